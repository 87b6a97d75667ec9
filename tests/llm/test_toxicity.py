"""Test that the toxicity model learns words and pairwise interactions. The insults and target group are fictional."""

import random
import zlib

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from moundline.llm import queries
from moundline.llm.factorization import FitSettings
from moundline.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)
from moundline.sources.tables import create_small_df
from tests.builders import values
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words

# XOR pattern: each word is toxic in half of its pairs, so the labels are not linearly separable.
PAIR_LABELS = {
    ("grubby", "zorbs"): 1,
    ("grubby", "boots"): 0,
    ("fine", "zorbs"): 0,
    ("fine", "boots"): 1,
}


def _make_labels(spark, rows):
    return create_small_df(spark, list(rows), "doc_id bigint, toxic int")


def _make_examples(seed: int, count: int) -> tuple[list[str], list[int]]:
    rng = random.Random(seed)
    pairs = rng.choices(list(PAIR_LABELS), k=count)
    return [" ".join([*random_words(rng, 10, 200), *pair]) for pair in pairs], [
        PAIR_LABELS[pair] for pair in pairs
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 20, 300)) + " grubbish" * (i % 8 == 0)
        for i in range(400)
    ]
    return fit_toxicity(
        make_documents(spark, texts),
        _make_labels(spark, ((i, int(i % 8 == 0)) for i in range(400))),
    )


@pytest.mark.parametrize("n_factors, lowest, highest", [(4, 0.98, 1.0), (0, 0.0, 0.76)])
def test_learning_pairwise_interactions_requires_latent_factors(
    spark, n_factors, lowest, highest
):
    texts, labels = _make_examples(1, 600)
    settings = FitSettings(n_factors=n_factors)
    fitted_model = fit_toxicity(
        make_documents(spark, texts),
        _make_labels(spark, enumerate(labels)),
        settings=settings,
    )
    held_out = zip(*_make_examples(2, 300))
    is_correct = [
        (fitted_model.probability(hash_terms(text.encode())) >= 0.5) == label
        for text, label in held_out
    ]
    assert lowest <= sum(is_correct) / len(is_correct) <= highest


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_dir
):
    scored = queries.toxicity_scores(spark, large_dir).toPandas()
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all() and list(scored.predicted) == list(
        scored.score >= THRESHOLD
    )
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_keeps_edge_case_texts_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs = make_documents(spark, [*EDGE_CASE_TEXTS, "filler " * 100_000 + "GRUBBISH!"])
    *edge_case_scores, long_text_score = values(
        score_toxicity(docs, model), "score", by="doc_id"
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and max(edge_case_scores) < THRESHOLD < long_text_score
    )
    non_toxic = drop_toxic(docs, model)
    assert (
        non_toxic.columns == docs.columns
        and values(non_toxic, "text", by="doc_id") == EDGE_CASE_TEXTS
    )


def test_drops_only_toxic_rows_when_ids_are_duplicated(spark, model):
    docs = make_documents(
        spark, ["grubbish", "calm", "grubbish", "mild", "mild"], [None, None, 1, 1, 1]
    )
    assert values(drop_toxic(docs, model), "text", by="text") == [
        "calm",
        "mild",
        "mild",
    ]


def test_invalid_labels_and_empty_input_fall_back_to_prior(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS)
    prior_model = fit_toxicity(
        docs, _make_labels(spark, [(None, 1), (0, None), (99, 1)])
    )
    assert values(
        score_toxicity(docs, prior_model), "score", by="doc_id"
    ) == pytest.approx([0.1] * len(EDGE_CASE_TEXTS))
    empty_docs = make_documents(spark, [])
    assert (
        drop_toxic(
            empty_docs, fit_toxicity(empty_docs, _make_labels(spark, []))
        ).collect()
        == []
    )


def test_fit_deduplicates_rows_and_labels(spark):
    docs = make_documents(spark, ["a b", "a c", "b c", None])
    labels = _make_labels(spark, enumerate([1, 1, 0, 0]))
    base_model = fit_toxicity(docs, labels)
    duplicates_model = fit_toxicity(docs.union(docs), labels.union(labels))
    assert (base_model.bias, base_model.parameters.tolist()) == (
        duplicates_model.bias,
        duplicates_model.parameters.tolist(),
    )
    assert (
        score_toxicity(
            docs.union(docs).withColumn("doc_id", lit(None)), base_model
        ).count()
        == 8
    )
