"""Test that packing places each token once, with minimal waste, within the token, document and attention limits."""

import math
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from moundline.llm import queries, token_pieces
from moundline.llm.packing import (
    PackingRules,
    assemble_sequences,
    best_fit,
    pack_documents,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's  <|endoftext|> e\u0301 \u0301x\u00a0y ΟΔΟΣ 12,5",
    "word " * 30_000,
    "aB. cD,, E,",
]
SMALL_RULES = PackingRules(max_tokens=64, max_documents=4, max_attention=2500)


def _encode_text(text: str | None, tokenizer: Tokenizer) -> np.ndarray:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def _assert_within_limits(rules: PackingRules, packed: pd.DataFrame) -> None:
    for _, pieces in packed.sort_values("offset").groupby("sequence_id"):
        lengths = pieces["length"].to_numpy()
        assert list(pieces["offset"]) == list(lengths.cumsum() - lengths)
        assert lengths.sum() <= rules.max_tokens and len(lengths) <= rules.max_documents
        assert lengths @ lengths <= rules.max_attention


@pytest.fixture(scope="module")
def word_tokenizer() -> str:
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_preserve_tokens_of_edge_case_texts(spark, name, monkeypatch):
    monkeypatch.setattr(token_pieces, "_PORTION_BYTES", 20)
    monkeypatch.setattr(token_pieces, "_MAX_REMEMBERED_BYTES", 1000)
    path = queries.get_tokenizer_path(name)
    packed = pack_documents(
        make_documents(spark, TEXTS).coalesce(1), path, 1, SMALL_RULES, n_pools=3
    )
    pieces = packed.toPandas().sort_values("piece")
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    _assert_within_limits(SMALL_RULES, pieces)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(TEXTS):
        doc_pieces = pieces[pieces.doc_id == doc_id]
        actual = [
            sequences[piece.sequence_id][piece.offset :][: piece.length]
            for piece in doc_pieces.itertuples()
        ]
        assert list(np.concatenate(actual)) == list(_encode_text(text, tokenizer))
        assert list(doc_pieces.start) == list(doc_pieces.piece * 50)


def test_packs_corpus_into_minimum_number_of_sequences(spark, tiny_dir, word_tokenizer):
    packed = queries.packed_pieces(spark, tiny_dir).toPandas()
    _assert_within_limits(PackingRules(), packed)
    assert packed.sequence_id.nunique() == math.ceil(packed["length"].sum() / 4096)

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = set()
    for doc in pd.read_parquet(f"{tiny_dir}/documents.parquet").itertuples():
        ids = _encode_text(doc.text, tokenizer)
        expected |= {
            (doc.doc_id, start, zlib.crc32(ids[start : start + 4096]))
            for start in range(0, len(ids), 4096)
        }
    assert sorted(zip(packed.doc_id, packed.start, packed.ids_crc32)) == sorted(
        expected
    )


def test_packing_with_null_and_duplicate_ids_is_independent_of_partitioning(
    spark, word_tokenizer
):
    rng = random.Random(1)
    texts = [" ".join(random_words(rng, rng.randrange(5))) for _ in range(60)]
    docs = make_documents(spark, texts, [None, 7, 7, *range(57)])
    single_partition, multi_partition = (
        pack_documents(df, word_tokenizer, 1, SMALL_RULES, 2)
        for df in (docs.coalesce(1), docs.repartition(3))
    )
    assert single_partition.count() == 60
    assert_same_rows(single_partition, multi_partition)


def test_empty_input_returns_no_pieces(spark, word_tokenizer):
    assert pack_documents(make_documents(spark, []), word_tokenizer, 1).collect() == []


@pytest.mark.parametrize(
    "changes, sequence",
    [
        ({}, 1),
        ({"selection": "dot"}, 0),
        ({"weights": (0.0, 0.0, 1.0)}, 0),
        ({"max_documents": 2}, 0),
        ({"max_documents": 2, "max_attention": 4900}, 2),
    ],
)
def test_best_fit_respects_selection_strategy_and_limits(changes, sequence):
    rules = PackingRules(**{"max_tokens": 100, "max_attention": 10_000, **changes})
    assert list(best_fit(np.array([70, 45, 45, 10]), rules)[0]) == [0, 1, 1, sequence]
