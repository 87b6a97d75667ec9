"""Tests for season tables, keyed tables and scratch storage, including recovery from interrupted writes."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from moundline.operators.lookup import filter_matching_rows
from moundline.sources import files, scratch
from moundline.sources.season_table import SeasonTable
from tests.builders import Stopped, list_part_files, stop, values


def _collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def seasons(spark, tmp_path) -> SeasonTable:
    table = SeasonTable(spark, str(tmp_path), {"season": "int", "n": "int"})
    table.write(
        spark.createDataFrame([(2022, 1), (2023, 2), (2024, 3)], "season int, n int")
    )
    return table


def test_write_overwrites_only_given_season_partitions(spark, seasons, tmp_path):
    unaffected_files = list_part_files(tmp_path / "season=2022")
    assert seasons.write(spark.sql("SELECT 2024 AS season, 9 AS n"), [2023]) == [
        2023,
        2024,
    ]
    assert _collect_sorted(seasons.read()) == [(2022, 1), (2024, 9)]
    assert list_part_files(tmp_path / "season=2022") == unaffected_files


def test_partition_lost_in_interrupted_rewrite_is_recovered_exactly_once(
    spark, seasons, monkeypatch
):
    original_write = SeasonTable.write

    def drop_partitions_and_fail(table, df, years):
        original_write(table, df.limit(0), years)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SeasonTable, "write", drop_partitions_and_fail)
        seasons.rewrite(seasons.read([2024]).withColumn("n", col("n") + 1), [2024])
    assert seasons.row_counts([2024]) == {2024: 0}

    seasons.recover()
    assert _collect_sorted(seasons.read()) == [(2022, 1), (2023, 2), (2024, 4)]
    seasons.rewrite(seasons.read([2024]).withColumn("n", col("n") + 1), [2024])
    seasons.recover()
    assert _collect_sorted(seasons.read([2024])) == [(2024, 5)]


@pytest.mark.parametrize("n_wanted", [0, 3, 1500])
def test_filter_matching_rows_handles_small_and_large_key_sets(spark, n_wanted):
    matched = filter_matching_rows(
        spark.range(5000), spark.range(0, 2 * n_wanted, 2), ["id"]
    )
    assert values(matched, "id", by="id") == list(range(0, 2 * n_wanted, 2))


def test_scratch_dir_is_under_checkpoint_dir_and_removed_on_exit(spark):
    with scratch.temporary_folder(spark, "test") as scratch_dir:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_dir.startswith(checkpoint_dir)
        assert scratch.materialize(spark.range(3), scratch_dir).count() == 3
    assert not files.exists(spark, scratch_dir)


def test_rolling_checkpoint_retains_only_latest_step(spark):
    with scratch.RollingCheckpoint(spark, "test") as checkpoint:
        first = checkpoint.advance(spark.range(3))
        second = checkpoint.advance(first.selectExpr("id + 1 AS id"))
        assert not files.exists(spark, first.inputFiles()[0])
        assert values(second, "id", by="id") == [1, 2, 3]
    assert not files.exists(spark, second.inputFiles()[0])


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=context), "test"
        )
