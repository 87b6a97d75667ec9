"""Test that near-duplicate clusters match an all-pairs comparison, regardless of chunk size."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from moundline.llm import queries, queries_sql, selection
from moundline.llm.batches import rebatch_by_key
from moundline.llm.components import connected_components
from moundline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from moundline.llm.odd_sketch import (
    N_SAMPLES,
    SKETCH_BITS,
    SimilaritySettings,
    minhash,
    odd_sketch,
    sketch_distances,
)
from moundline.sources.tables import create_small_df
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, random_words, run_sql


def _connected_components(n_nodes: int, edges) -> list[int]:
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def _replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    edit_indices = rng.sample(range(len(words)), n_edits)
    return [
        f"new{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(words)
    ]


def test_corpus_clusters_match_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, "documents", queries_sql.DUPLICATE_COMPONENTS)
    assert_same_rows(queries.duplicate_components(spark, small_dir), expected)


@pytest.mark.parametrize("chunk_documents", [2048, 6])
def test_large_near_threshold_cluster_and_chain_match_brute_force(
    spark, chunk_documents
):
    rng = random.Random(7)
    original = random_words(rng, 150)
    chain = [random_words(rng, 150)]
    while len(chain) < 50:
        chain.append(_replace_random_words(rng, chain[-1], 2))
    variants = [
        _replace_random_words(rng, original, rng.randrange(1, 6)) for _ in range(80)
    ]
    texts = [
        *variants,
        *(_replace_random_words(rng, words, 1) for words in variants[:30]),
        *chain,
        *[chain[0]] * 60,
    ]
    rng.shuffle(texts)

    shingles = [set(zip(*(words[shift:] for shift in range(5)))) for words in texts]
    similar_pairs = (
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    actual = find_near_duplicates(
        make_documents(spark, map(" ".join, texts)), chunk_documents=chunk_documents
    )
    assert values(actual, "component_id", by="doc_id") == _connected_components(
        len(texts), similar_pairs
    )


def test_applies_exact_threshold_and_handles_edge_case_texts(spark):
    words = [f"w{i}" for i in range(60_000)]
    word_ranges = [
        (0, 102),
        (0, 87),
        (200, 302),
        (200, 286),
        (400, 60_000),
        (500, 60_000),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "THE\tsame\r\ntext ",
        "é ß 梦 🙂\0 İ",
        *(" ".join(words[a:b]) for a, b in word_ranges),
    ]
    actual = find_near_duplicates(
        make_documents(spark, texts), SimilaritySettings(3, 0.85)
    )
    assert values(actual, "component_id", by="doc_id") == [
        0,
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        6,
        9,
        10,
        10,
        12,
        13,
        14,
        14,
    ]
    assert values(actual, "n_shingles", by="doc_id")[:12] == [
        0,
        0,
        0,
        1,
        3,
        1,
        1,
        1,
        1,
        3,
        100,
        85,
    ]


@pytest.mark.parametrize("max_broadcast_ids", [1000, 0])
def test_keeps_one_row_per_cluster_and_preserves_schema(
    spark, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(selection, "_MAX_BROADCAST_IDS", max_broadcast_ids)
    docs = make_documents(
        spark, ["a b", "a b", "A B", "a b", None, None], [1, 1, 2, None, 3, 4]
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.dtypes == docs.dtypes and values(deduped, "doc_id", by="doc_id") == [
        None,
        1,
        3,
        4,
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_sketches_estimate_high_similarity_without_false_negatives_at_threshold():
    rng = np.random.default_rng(3)
    settings = SimilaritySettings()
    distances = []
    for _ in range(500):
        elements = rng.integers(2**64, size=500, dtype=np.uint64)
        signature_a = minhash(elements[:450])
        signature_b = minhash(elements[50:])
        assert (
            settings.band_keys(signature_a) == settings.band_keys(signature_b)
        ).any()
        distances.append(
            sketch_distances(odd_sketch(signature_a), odd_sketch(signature_b)[None])[0]
        )
    estimates = 1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(
        1 - 2 * np.array(distances) / SKETCH_BITS
    )
    assert estimates.mean() == pytest.approx(0.8, abs=0.005) and estimates.std() < 0.025
    assert max(distances) < settings.max_sketch_distance


def test_connected_components_merges_chains_and_stars_across_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(ids[:299], ids[1:300]),
        *((max(ids[300:]), leaf) for leaf in ids[300:]),
    ]
    edges_df = create_small_df(spark, edges, "one bigint, other bigint").repartition(8)
    actual = dict(connected_components(edges_df, str(tmp_path)).collect())
    assert [actual.get(node, node) for node in range(400)] == _connected_components(
        400, edges
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 10])
def test_rebatch_keeps_each_key_in_one_batch(batch_rows):
    keys = [1, 1, 1, 1, 2, 3, 3, 4, 4]
    input_batches = pa.table({"key": keys}).to_batches(batch_rows)
    batches = [
        batch["key"].to_pylist() for batch in rebatch_by_key(input_batches, "key")
    ]
    assert sum(batches, []) == keys and sum(len(set(batch)) for batch in batches) == 4
