"""Test that lattice encoding matches SentencePiece token IDs and decoding restores the original text."""

import random
import re
from dataclasses import replace
from itertools import product

import pandas as pd
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from moundline.llm import queries
from moundline.llm.piece_encoding import decode_ids, encode_texts
from moundline.llm.piece_lattice import segment_words
from moundline.llm.piece_model import PieceModel, build_unigram_edges
from moundline.sources.tables import create_small_df
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def library(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.proto)


def test_corpus_encoding_matches_sentencepiece(spark, tiny_dir, library):
    encoded = (
        queries.piece_ids(spark, tiny_dir)
        .toPandas()
        .merge(pd.read_parquet(f"{tiny_dir}/documents.parquet"))
    )
    assert len(encoded) == 200 and encoded.round_trip.all()
    assert list(map(list, encoded.ids)) == library.encode(list(encoded.text))


def test_edge_case_and_random_texts_round_trip_with_small_blocks(spark, model, library):
    rng = random.Random(5)
    pieces = [edge.piece.replace("▁", " ") for edge in model.edges]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(pieces, k=12)) for _ in range(300)),
        *("".join(rng.choices(" at=-", k=60)) for _ in range(50)),
        *(" " * count + suffix for count in range(50) for suffix in ("", "the")),
        "long text " * 20_000,
        "".join(rng.choices("aeint", k=60_000)),
    ]
    encoded = encode_texts(make_documents(spark, texts), model, block_bytes=4000)
    actual = values(
        encoded.withColumn("text", decode_ids(col("ids"), model)).coalesce(1),
        "ids",
        "text",
        by="doc_id",
    )
    assert actual == [(library.encode(text or ""), text or "") for text in texts]


@pytest.mark.parametrize(
    "texts, ids", [([], []), ([None], [1]), (["a b", "a b", "c"], [4, 4, None])]
)
def test_encodes_all_rows_including_null_and_duplicate_ids(
    spark, model, library, texts, ids
):
    actual = encode_texts(make_documents(spark, texts, ids), model).collect()
    expected = [
        (doc_id, library.encode(text or "")) for doc_id, text in zip(ids, texts)
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_unigram_segmentation_maximizes_score(spark, model):
    rng = random.Random(2)
    vocab = [
        "a",
        "b",
        *rng.sample(
            [
                "".join(chars)
                for size in (2, 3, 4)
                for chars in product("ab", repeat=size)
            ],
            14,
        ),
    ]
    scores = {piece: -rng.uniform(1, 9) for piece in vocab}

    def compute_best_score(word: str) -> float:
        prefixes = (piece for piece in vocab if word.startswith(piece))
        return max(
            (
                scores[piece] + compute_best_score(word[len(piece) :])
                for piece in prefixes
            ),
            default=0.0,
        )

    edges = build_unigram_edges(
        {piece: (token_id, scores[piece]) for token_id, piece in enumerate(vocab)}
    )
    words = [("".join(chars),) for chars in product("ab", repeat=7)]
    unigram_model = replace(model, edges=edges, byte_ids=[], unknown_id=99)
    words_df = create_small_df(spark, [*words, ("?",)], "word string").withColumn(
        "key", col("word")
    )
    segmented = dict(segment_words(words_df, unigram_model).collect())
    assert segmented.pop("?") == [99] and len(segmented) == len(words)
    for word, ids in segmented.items():
        assert "".join(vocab[token_id] for token_id in ids) == word
        assert sum(scores[vocab[token_id]] for token_id in ids) == pytest.approx(
            compute_best_score(word)
        )


def test_decoding_special_and_invalid_ids_matches_sentencepiece(spark, model, library):
    rows = [
        (0, [1, 272, 2]),
        (1, [272, 0, 3 + 0xE2]),
        (2, [272, -5, 32_000, None]),
        (3, []),
        (4, None),
    ]
    decoded = create_small_df(spark, rows, "n int, ids array<int>").withColumn(
        "text", decode_ids(col("ids"), model)
    )
    expected = [
        library.decode(rows[0][1]),
        library.decode(rows[1][1]),
        library.decode([272, 0, 0, 0]),
        "",
        None,
    ]
    assert values(decoded, "text", by="n") == expected


def test_blocks_and_words_are_each_shuffled_once(spark, model, configure, capsys):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    encode_texts(make_documents(spark, ["a b"]), model).explain()
    shuffle_keys = re.findall(
        r"- Exchange hashpartitioning\((\w+)", capsys.readouterr().out
    )
    assert sorted(shuffle_keys) == ["block", "block", "key"]
