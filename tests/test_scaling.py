"""Tests that physical plans scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundline.features.master import build_master
from moundline.operators.lookup import join_dimension
from moundline.operators.slicing import colocate
from moundline.plans import seasons
from moundline.queries import ingestion, players, quality, steps
from moundline.sources.tables import read_feed


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_deduplicates_before_shuffle_and_prunes_unused_columns(
    spark, tiny_dir, plan_of
):
    plan = plan_of(players.batter_weak_zones(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(game_pk.*\n.*WindowGroupLimit .*Partial", plan
    )
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(pitch_type\)", plan)
    assert "release_speed" not in plan


def test_colocate_repartitions_only_without_hot_keys(spark, plan_of):
    balanced = spark.range(300_000).selectExpr("id % 1000 AS key")
    assert "Exchange hashpartitioning(key" in plan_of(colocate(balanced, ["key"]))
    assert "Exchange" not in plan_of(
        colocate(balanced.selectExpr("if(key < 333, 0, key) AS key"), ["key"])
    )


@pytest.mark.parametrize(
    "query", [steps.prev_pitch, quality.at_bat_gaps, quality.duplicate_audit]
)
def test_pitch_and_at_bat_queries_use_single_shuffle(spark, tiny_dir, plan_of, query):
    assert plan_of(query(spark, tiny_dir)).count("Exchange") == 1


def test_year_range_filter_is_pushed_down(spark, tiny_dir, plan_of):
    assert "GreaterThanOrEqual(game_date,2015-01-01)" in plan_of(
        ingestion.coverage_gaps(spark, tiny_dir)
    )


def test_season_report_uses_partition_pruning(spark, tiny_dir, tmp_path, plan_of):
    cleaned_dir = str(tmp_path / "cleaned")
    features_dir = str(tmp_path / "features")
    seasons.clean_feed(read_feed(spark, tiny_dir), cleaned_dir)
    seasons.write_season_features(spark, cleaned_dir, features_dir)
    filters = re.findall(
        r"PartitionFilters: \[([^\]]*)\]",
        plan_of(seasons.report_season(spark, features_dir, 2024)),
    )
    assert filters and all("= 2024" in predicate for predicate in filters)


def test_master_build_slices_hot_keys_without_forcing_player_broadcast(
    spark, odd_dir, sliced, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(build_master(read_feed(spark, odd_dir)))
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)
    for player_col in ("batter", "pitcher"):
        assert re.search(rf"Exchange hashpartitioning\({player_col}#\w+, _slice", plan)
    assert all(
        keys.startswith("coalesce(_slice")
        for keys in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    )


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, configure, plan_of
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    configure("spark.sql.shuffle.partitions", 32)
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "hash(id) AS x"
    )
    joined = (
        join_dimension(facts, facts.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum("x"), F.max("count"))
    )
    assert len(joined.collect()) == 1000
    assert "skew=true" in plan_of(joined)
