"""Tests that partition sizes stay bounded as tables grow and that only required rows and columns are shuffled."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from moundline.features import season
from moundline.features.master import build_master
from moundline.models.training_set import TrainingSet
from moundline.operators import lookup, slicing
from moundline.queries import features, ingestion, quality, steps, workspace
from moundline.sources.scratch import materialize
from moundline.sources.tables import read_feed
from tests.builders import make_deliveries, values
from tests.compare import assert_same_rows

N_PITCHES = 3000
TASK_ROWS = 200


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic feed (pitches 2, 4 and 6 per at-bat, each appearing twice) and two updates for one game."""
    data_dir = tmp_path_factory.mktemp("feed")
    pitches = [
        {
            "game_pk": n // 30,
            "at_bat_number": n // 3,
            "pitch_number": 2 + n % 3 * 2,
            "batter": n % 500,
        }
        for n in range(N_PITCHES)
    ]
    updates = [pitches[0] | {"zone": 9}, pitches[0] | {"pitch_number": 1}]
    make_deliveries(spark, pitches * 2).write.parquet(f"{data_dir}/pitch_feed.parquet")
    make_deliveries(spark, updates).write.parquet(f"{data_dir}/pitch_updates.parquet")
    return str(data_dir)


@pytest.fixture
def small_tasks(configure) -> None:
    """Configure a small target task size and far too few default shuffle partitions for the data."""
    configure("spark.sql.shuffle.partitions", 1)
    configure(slicing.TASK_ROWS_SETTING, TASK_ROWS)
    configure(slicing.HOT_GROUP_SETTING, TASK_ROWS)


@pytest.fixture
def shuffled(capsys, configure):
    """Return a function that lists the input column names of each shuffle in a physical plan."""
    configure("spark.sql.debug.maxToStringFields", 100)

    def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return [
            set(re.findall(r"(\w+)#", exchange_input))
            for exchange_input in exchange_inputs
        ]

    return get_shuffle_columns


def _max_partition_rows(df: DataFrame) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_deduplication_has_bounded_partition_size(spark, feed_dir, small_tasks):
    pitches = steps.dedupe_pitches(spark, feed_dir)
    assert _max_partition_rows(pitches) < 2 * TASK_ROWS
    assert values(pitches, "src_order", by="src_order") == list(range(1, N_PITCHES + 1))


def test_hot_key_is_deduplicated_before_shuffle(spark, small_tasks, tmp_path, capsys):
    make_deliveries(spark, [{"pitch_number": 1}] * N_PITCHES).write.parquet(
        f"{tmp_path}/pitch_feed.parquet"
    )
    pitches = steps.dedupe_pitches(spark, str(tmp_path))
    pitches.explain()
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial", capsys.readouterr().out
    )
    assert values(pitches, "src_order") == [1]


def test_cleaning_has_bounded_partition_size(spark, feed_dir, small_tasks):
    cleaned = steps.clean_pitches(spark, feed_dir)
    assert _max_partition_rows(cleaned) < 2 * TASK_ROWS and cleaned.count() == N_PITCHES


@pytest.mark.parametrize(
    "add_rate", [season.add_recent_whiff_rate, season.add_recent_ff_usage]
)
def test_rolling_rates_have_bounded_partition_size_for_one_or_many_players(
    spark, feed_dir, small_tasks, add_rate
):
    assert (
        _max_partition_rows(add_rate(materialize(workspace.cleaned(spark, feed_dir))))
        < 3 * TASK_ROWS
    )


def test_gap_detection_has_bounded_partition_size(spark, feed_dir, small_tasks):
    gaps = quality.at_bat_gaps(spark, feed_dir)
    assert (
        _max_partition_rows(gaps) < 2 * TASK_ROWS
        and values(gaps, "n_undelivered") == [1] * N_PITCHES
    )


def test_season_features_shuffle_full_rows_once(spark, feed_dir, shuffled):
    season_features = season.build_season_features(
        materialize(workspace.cleaned(spark, feed_dir))
    )
    assert sum("release_speed" in columns for columns in shuffled(season_features)) == 1
    assert season_features.count() == N_PITCHES


def test_feature_path_comparison_does_not_materialize_unused_columns(spark, feed_dir):
    input_files = quality.feature_path_comparison(spark, feed_dir).inputFiles()
    assert input_files and not any(
        "events" in pq.read_schema(path).names for path in input_files
    )


def _assert_broadcast_anti_join(df: DataFrame, capsys) -> None:
    df.explain()
    assert re.search(
        r"BroadcastHashJoin \[game_pk#\w+\], \[game_pk#\w+\], LeftAnti",
        capsys.readouterr().out,
    )


def test_sparse_join_matches_left_join_with_null_and_duplicate_keys(spark):
    left = spark.createDataFrame(
        [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (None, 1)], "game int, pitch int"
    )
    right = spark.createDataFrame(
        [(1, 1, 5), (1, 1, 6), (None, 1, 7), (3, 1, 8)], "game int, pitch int, mark int"
    )
    assert_same_rows(
        lookup.left_join_sparse(left, right, ["game", "pitch"]),
        left.join(right, ["game", "pitch"], "left"),
    )


def test_upsert_does_not_shuffle_unaffected_games(spark, feed_dir, capsys):
    merged = ingestion.upsert_corrections(spark, feed_dir)
    _assert_broadcast_anti_join(merged, capsys)
    outcomes = dict(merged.groupBy("outcome").count().collect())
    assert outcomes == {"inserted": 1, "updated": 1, "unchanged": N_PITCHES - 1}


def test_flagging_new_pitches_does_not_shuffle_unaffected_games(
    spark, feed_dir, capsys
):
    refreshed = features.refresh_season_features(spark, feed_dir)
    _assert_broadcast_anti_join(refreshed, capsys)
    assert dict(refreshed.groupBy("is_new").count().collect()) == {
        True: 1,
        False: N_PITCHES,
    }


def test_encoder_does_not_shuffle_probability_columns_with_pitches(
    spark, feed_dir, configure, shuffled
):
    master = workspace.materialize_master(spark, feed_dir)
    encoder = TrainingSet.prepare(master, "zone").encoder
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    pitch_shuffles = [
        columns
        for columns in shuffled(encoder.transform(master))
        if "game_pk" in columns
    ]
    assert len(pitch_shuffles) == 2 and not any(
        {"chances", "pitcher_shares"} & columns for columns in pitch_shuffles
    )


def test_labeling_row_origin_does_not_shuffle_unaffected_games(spark, feed_dir, capsys):
    refreshed = features.refresh_master_features(spark, feed_dir)
    _assert_broadcast_anti_join(refreshed, capsys)
    assert dict(refreshed.groupBy("origin").count().collect()) == {
        "added": 1,
        "replaced": 1,
        "kept": N_PITCHES - 1,
    }


def test_large_master_build_joins_rates_without_shuffling_full_rows(
    spark, feed_dir, small_tasks, shuffled
):
    master = build_master(read_feed(spark, feed_dir))
    assert not any("release_speed" in columns for columns in shuffled(master))
    assert (
        master.count() == N_PITCHES
        and spark.catalog.listTables(pattern="moundline*") == []
    )


def test_bucketed_master_build_matches_unbucketed_with_null_keys(
    spark, odd_dir, configure
):
    null_intervals = {
        "game_pk": 7,
        "at_bat_number": 11,
        "pitch_number": 13,
        "game_date": 17,
    }
    nullable_keys = {
        name: when(col("src_order") % n > 0, col(name))
        for name, n in null_intervals.items()
    }
    feed = read_feed(spark, odd_dir).withColumns(nullable_keys)
    unbucketed = materialize(build_master(feed))
    configure(slicing.TASK_ROWS_SETTING, feed.count() // 3)
    configure(slicing.HOT_GROUP_SETTING, 1)
    assert_same_rows(build_master(feed), unbucketed)
