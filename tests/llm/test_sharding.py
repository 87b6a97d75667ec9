"""Test that shards are balanced by row count and stratified by source."""

import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit

from moundline.llm import queries
from moundline.llm.sharding import assign_shards, write_shards
from tests.builders import list_part_files
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns


def _assert_balanced_and_contiguous(sharded: pd.DataFrame, n_shards: int) -> None:
    assert np.ptp(np.bincount(sharded.shard, minlength=n_shards)) <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded.groupby("shard").slot
    )


@pytest.fixture(scope="module")
def skewed(spark):
    source = expr(
        "CASE WHEN id < 600 THEN 'hot' WHEN id < 900 THEN string(id % 3) WHEN id < 990 THEN 'rare' END"
    )
    return with_conflicting_columns(
        spark.range(1003).select(col("id").alias("doc_id"), source.alias("source"))
    )


def test_shards_and_slot_ranges_preserve_source_distribution(skewed):
    sharded = (
        assign_shards(skewed, 7)
        .toPandas()
        .fillna("none")
        .sort_values(["shard", "slot"])
    )
    _assert_balanced_and_contiguous(sharded, 7)
    assert sorted(sharded.doc_id) == list(range(1003))
    source_one_hot = pd.get_dummies(sharded.source).to_numpy()
    assert (
        np.abs((source_one_hot - source_one_hot.mean(axis=0)).cumsum(axis=0)).max()
        < 2.5
    )


def test_order_depends_on_seed_not_partitioning(skewed, configure):
    baseline = assign_shards(skewed, 7).toArrow()
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(assign_shards(skewed.repartition(5), 7), baseline)
    reseeded = (
        assign_shards(skewed, 7, seed=1)
        .toPandas()
        .merge(baseline.to_pandas(), on="doc_id")
    )
    assert (reseeded.shard_x == reseeded.shard_y).mean() < 0.25


def test_written_shards_are_sorted_by_slot_across_part_files(
    skewed, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_shards(skewed, str(tmp_path / "out"), 2)
    part_files = sorted(list_part_files(tmp_path / "out" / "shard=1"))
    assert len(part_files) > 2 and list(
        pd.concat(map(pd.read_parquet, part_files)).slot
    ) == list(range(501))


@pytest.mark.parametrize("count", [0, len(EDGE_CASE_TEXTS)])
def test_assigns_slots_to_all_edge_case_rows(spark, count):
    docs = (
        make_documents(spark, EDGE_CASE_TEXTS, [None, None, 1, 2, 3, 4, 5, 5])
        .withColumn("shard", lit("old"))
        .limit(count)
    )
    sharded = assign_shards(docs, 11).toPandas()
    assert len(sharded) == count and list(sharded.columns) == [*docs.columns, "slot"]
    _assert_balanced_and_contiguous(sharded, 11)


def test_shard_assignments_include_sizes_and_checksums(spark, small_dir):
    sharded = queries.shard_assignments(spark, small_dir).toPandas()
    _assert_balanced_and_contiguous(sharded, 8)
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    expected = [
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()))
        for doc in docs.itertuples()
    ]
    assert sorted(zip(sharded.doc_id, sharded["size"], sharded.text_crc32)) == sorted(
        expected
    )
