"""Test that inner product and nearest neighbour search match brute-force results."""

import math
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from moundline.llm import queries, queries_sql
from moundline.llm.exact_search import quantize, top_inner_products
from moundline.llm.neighbours import nearest_neighbours
from moundline.sources.tables import read_table, create_small_df
from tests.builders import values
from tests.compare import assert_same_rows
from tests.llm.corpora import run_sql, with_conflicting_columns

DENSE = "vec_id bigint, embedding array<float>"
SPARSE = "vec_id bigint, terms array<int>, values array<bigint>"


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory) -> str:
    """Write vectors with widely varying norms. A third are exact or near duplicates of one vector; some are invalid."""
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(900, 12)) * 10.0 ** rng.integers(-3, 4, (900, 1))
    vectors[::3] = vectors[0]
    vectors[3::6] *= 1 + 1e-4 * rng.normal(size=(150, 12))
    rows = vectors.tolist()
    rows[100], rows[200] = None, [0.0] * 12
    rows[400][0], rows[500][1], rows[7][2] = None, math.nan, -math.inf
    data_dir = tmp_path_factory.mktemp("vectors")
    table = pa.table(
        {"vec_id": range(900), "embedding": pa.array(rows, pa.list_(pa.float32()))}
    )
    pq.write_table(table, data_dir / "embeddings.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.best_matches, queries_sql.BEST_MATCHES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["inner_product", "distance"],
)
def test_embedding_search_matches_reference_sql(spark, small_dir, query, sql):
    assert_same_rows(query(spark, small_dir), run_sql(small_dir, "embeddings", sql))


def test_inner_products_of_edge_case_vectors_across_tiles(spark, awkward_dir):
    vectors = quantize(
        with_conflicting_columns(read_table(spark, awkward_dir, "embeddings")), 64
    )
    actual = top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 20, block_values=400
    )
    assert_same_rows(
        actual, run_sql(awkward_dir, "embeddings", queries_sql.BEST_MATCHES)
    )


def test_neighbours_of_edge_case_vectors_across_tiles(spark, awkward_dir):
    vectors = with_conflicting_columns(read_table(spark, awkward_dir, "embeddings"))
    actual = nearest_neighbours(
        vectors.filter("vec_id % 100 = 0"), vectors, 10, block_values=800
    )
    assert_same_rows(
        actual, run_sql(awkward_dir, "embeddings", queries_sql.NEAREST_EMBEDDINGS)
    )


def test_sparse_vectors_without_shared_terms_score_zero(spark):
    rng = random.Random(1)
    sparse = [
        {term: rng.randint(-9, 9) for term in rng.sample(range(90), rng.randrange(5))}
        for _ in range(80)
    ]
    rows = [
        (vec_id, list(entries), list(entries.values()))
        for vec_id, entries in enumerate(sparse)
    ]
    vectors = create_small_df(spark, rows, SPARSE)

    def brute_force_top_k(query_id: int) -> list[tuple]:
        scores = (
            sum(
                value * candidate.get(term, 0)
                for term, value in sparse[query_id].items()
            )
            for candidate in sparse
        )
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )
        return [(query_id, vec_id, -neg_score) for neg_score, vec_id in ranked[:6]]

    actual = values(
        top_inner_products(vectors, vectors, 6),
        "query_id",
        "vec_id",
        "score",
        by=["query_id", "rank"],
    )
    assert actual == [
        hit for query_id in range(80) for hit in brute_force_top_k(query_id)
    ]


def test_handles_fewer_than_k_vectors_short_vectors_and_duplicate_or_null_ids(spark):
    vectors = create_small_df(
        spark,
        [(0, [3.0, 4.0]), (1, [3.0]), (1, [3.0]), (None, [3.0, 4.0]), (2, [])],
        DENSE,
    )
    is_query = col("vec_id") == 0
    assert (
        values(
            nearest_neighbours(vectors.filter(is_query), vectors, 5),
            "vec_id",
            "score",
            by="rank",
        )
        == [(1, 4.0)] * 2
    )
    quantized = quantize(vectors, 1)
    assert values(
        top_inner_products(quantized.filter(is_query), quantized, 5), "score", by="rank"
    ) == [9, 9, 0]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_results(spark, rows):
    vectors = create_small_df(spark, rows, DENSE)
    assert nearest_neighbours(vectors, vectors, 3).collect() == []
    assert (
        top_inner_products(quantize(vectors, 64), quantize(vectors, 64), 3).collect()
        == []
    )


def test_score_overflow_raises_error(spark):
    vectors = create_small_df(spark, [(0, [0], [2**40]), (1, [0], [2**40])], SPARSE)
    with pytest.raises(PythonException, match="lower scale"):
        top_inner_products(vectors, vectors, 1).collect()
