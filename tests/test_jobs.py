"""Tests for batch job output, idempotency and recovery after interruption."""

import logging

import pandas as pd
import pytest

from moundline.operators.columns import SchemaError
from moundline.plans import ingest, refresh, seasons, validation
from moundline.queries import features_sql, players_sql
from moundline.schema import TIME_ORDER
from moundline.sources import files
from moundline.sources.season_table import SeasonTable
from moundline.sources.tables import (
    UPDATES,
    read_feed,
    read_table,
    read_updates,
    overwrite_table,
)
from tests.builders import (
    Stopped,
    list_part_files,
    make_deliveries,
    stop,
    values,
    write_files,
)
from tests.compare import assert_same_rows, run_sql

CHUNKS = [
    "sc_2023-03-25_2023-03-30.csv",
    "sc_2024-03-25_2024-03-30.csv",
    "sc_2024-11-02_2024-11-05.csv",
]
HEADER = "game_pk,at_bat_number,pitch_number,game_date,pitch_type,zone"


@pytest.fixture
def feed(spark):
    days = ["2023-03-25", "2024-03-30", "2024-03-30", "2024-11-05", "2022-11-06"]
    return make_deliveries(
        spark, ({"game_date": day, "pitch_name": "Four-seamer"} for day in days)
    )


def test_ingestion_is_idempotent_and_leaves_empty_windows_pending(
    spark, feed, tmp_path
):
    first_run = ingest.ingest_windows(feed.drop("events"), str(tmp_path), 2023, 2024)
    written_files = list_part_files(tmp_path)
    second_run = ingest.ingest_windows(feed, str(tmp_path), 2023, 2024)
    assert (first_run.landed, len(first_run.empty)) == (CHUNKS, 73)
    assert (second_run.landed, second_run.empty) == ([], first_run.empty)
    assert list_part_files(tmp_path) == written_files
    header = min(written_files).read_text().splitlines()[0]
    assert (
        header.startswith("pitch_type,pitch_name,batter,")
        and ",on_3b,description," in header
    )


def test_compaction_reports_counts_quarantines_bad_rows_and_overwrites_only_requested_seasons(
    spark, tmp_path
):
    contents = {
        "sc_2023-a.csv": f"{HEADER}\n9,1,1,2023-05-01,FF,1\n",
        "sc_2024-a.csv": f"{HEADER}\n1,1,2,2024-05-02,FF,1\nbroken\n2,1,1,2024-05-01,SL,2\n",
        "sc_2024-b.csv": f"{HEADER}\n1,1,2,2024-05-02,CH,3\n",
    }
    chunks = write_files(tmp_path / "in", contents)
    output = tmp_path / "out"
    quarantine = str(tmp_path / "bad")
    result = seasons.combine_chunks(spark, chunks, str(output), quarantine, 2022, 2024)
    assert result == seasons.CompactionResult(
        {2023: 1, 2024: 2}, {2023: 1, 2024: 2}, [2022]
    )
    part_files = sorted(list_part_files(output / "file_name=season_2024.csv"))
    assert [
        line[:2] for path in part_files for line in path.read_text().splitlines()[1:]
    ] == ["SL", "FF"]

    write_files(tmp_path / "in", {"sc_2023-a.csv": HEADER})
    assert seasons.combine_chunks(
        spark, chunks, str(output), quarantine, 2023, 2023
    ).rows == {2023: 0}
    assert values(
        seasons.read_season_files(spark, str(output), [2023, 2024]), "season"
    ) == [2024, 2024]
    rejected = values(
        spark.read.parquet(quarantine),
        "file_path",
        "line_no",
        "line_text",
        "problem",
        by="line_no",
    )
    assert rejected == [("sc_2024-a.csv", 3, "broken", "field_count")]


def test_ingestion_through_cleaning_preserves_newlines_and_keeps_first_occurrence(
    spark, tmp_path
):
    duplicates = [
        {"pitch_number": 1, "zone": zone, "pitch_name": "two\nlines"}
        for zone in range(1, 200)
    ]
    chunks, seasons_dir, cleaned, quarantine = (
        str(tmp_path / name) for name in ("in", "files", "cleaned", "bad")
    )
    ingest.ingest_windows(
        make_deliveries(spark, [*duplicates, {}]).repartition(5), chunks, 2024, 2024
    )
    seasons.combine_chunks(spark, chunks, seasons_dir, quarantine)
    seasons.clean_season_files(spark, seasons_dir, cleaned, quarantine)
    assert values(
        seasons.get_cleaned_table(spark, cleaned).read(), "zone", "pitch_name"
    ) == [(1, "two\nlines"), (5, None)]
    assert not list_part_files(tmp_path / "bad")


def test_season_output_is_globally_sorted_across_part_files(
    spark, small_dir, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = read_feed(spark, small_dir).selectExpr(
        "*", "int(2023 + src_order % 2) AS season"
    )
    row_counts = seasons.write_season_files(df, str(tmp_path), [2023, 2024])
    part_files = sorted(list_part_files(tmp_path / "file_name=season_2024.csv"))
    written = pd.concat(map(pd.read_csv, part_files)).set_index(list(TIME_ORDER))
    assert len(part_files) > 2 and len(written) == row_counts[2024]
    assert written.index.is_monotonic_increasing


def test_compaction_without_chunks_returns_empty_result(spark, tmp_path):
    chunks = write_files(tmp_path / "in", {"notes.txt": "nothing yet"})
    result = seasons.combine_chunks(
        spark, chunks, str(tmp_path / "out"), str(tmp_path / "bad"), 2024, 2024
    )
    assert result == seasons.CompactionResult({}, {}, [2024])


def test_season_pipeline_resumes_without_reingesting(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(seasons, "write_season_features", stop)
        seasons.run_season_pipeline(read_feed(spark, odd_dir), str(tmp_path))
    ingested_files = list_part_files(tmp_path / "chunks")
    summary = seasons.run_season_pipeline(read_feed(spark, odd_dir), str(tmp_path))
    assert_same_rows(summary, run_sql(odd_dir, features_sql.SEASON_PIPELINE_SUMMARY))
    assert list_part_files(tmp_path / "chunks") == ingested_files


def test_validation_accounts_for_every_row_and_checks_schema(spark, odd_dir, tmp_path):
    df = read_feed(spark, odd_dir)
    valid_dir = str(tmp_path / "passed")
    rejected = validation.validate_deliveries(df, valid_dir, str(tmp_path / "bad"))
    assert_same_rows(
        spark.read.parquet(valid_dir).unionByName(rejected.drop("reasons")), df
    )
    with pytest.raises(
        SchemaError,
        match="balls is missing, expected int; zone is string, expected int",
    ):
        validation.validate_deliveries(
            df.drop("balls").withColumn("zone", df.zone.cast("string")),
            valid_dir,
            valid_dir,
        )


def test_retried_merge_moves_pitch_to_corrected_season_exactly_once(
    spark, feed, tmp_path, monkeypatch
):
    raw_dir = str(tmp_path)
    refresh.write_raw_seasons(feed, raw_dir)
    unaffected_files = list_part_files(tmp_path / "season=2022")
    updates = make_deliveries(
        spark, [{"zone": 1}, {"pitch_number": 1, "zone": None}, {"pitch_number": 9}]
    )
    updates = updates.drop("pitch_name")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(SeasonTable, "write", stop)
        refresh.merge_corrections(updates, raw_dir)

    refresh.merge_corrections(updates, raw_dir)
    merged = values(
        refresh.get_raw_table(spark, raw_dir).read(),
        "pitch_number",
        "season",
        "zone",
        "pitch_name",
    )
    assert (len(merged), merged[0], merged[-1]) == (
        6,
        (1, 2024, None, "Four-seamer"),
        (9, 2024, 5, None),
    )
    assert list_part_files(tmp_path / "season=2022") == unaffected_files
    files_before_rerun = list_part_files(tmp_path)
    assert refresh.merge_corrections(updates, raw_dir).isEmpty()
    assert list_part_files(tmp_path) == files_before_rerun


def test_refresh_rebuilds_only_seasons_with_new_pitches(spark, feed, tmp_path):
    cleaned = str(tmp_path / "cleaned")
    features_dir = tmp_path / "features"
    seasons.clean_feed(feed, cleaned)
    seasons.write_season_features(spark, cleaned, str(features_dir))
    unaffected_files = list_part_files(features_dir / "season=2023")
    updates = make_deliveries(
        spark,
        [
            {"game_date": "2023-03-25", "zone": 9},
            {"pitch_number": 1, "game_date": "2024-03-30", "zone": 8},
        ],
    )
    assert values(refresh.refresh_features(updates, str(features_dir)), "season") == [
        2024
    ]
    assert values(
        seasons.get_feature_table(spark, str(features_dir)).read([2024]), "prev_zone"
    ) == [0, 8, 5, 5]
    assert list_part_files(features_dir / "season=2023") == unaffected_files
    files_before_rerun = list_part_files(features_dir)
    assert refresh.refresh_features(updates, str(features_dir)).isEmpty()
    assert list_part_files(features_dir) == files_before_rerun


def test_profile_refresh_applies_updates_exactly_once_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    profiles = refresh.PitcherProfiles(spark, str(tmp_path))
    updates = read_updates(spark, odd_dir)
    profiles.start(read_feed(spark, odd_dir))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, "League", stop)
        profiles.refresh(updates)
    profiles.refresh(updates)
    expected = run_sql(odd_dir, players_sql.REFRESHED_STYLES)
    assert_same_rows(profiles.read(), expected)

    profiles.refresh(updates)
    per_refresh_columns = ["n_new", "old_style"]
    assert_same_rows(
        profiles.read().drop(*per_refresh_columns),
        expected.drop_columns(per_refresh_columns),
    )


def test_season_pipeline_dedup_keeps_first_occurrence_and_shuffles_only_rescheduled_games(
    spark, tmp_path, monkeypatch
):
    date_changes = [
        {"game_date": "2024-07-01", "zone": None},
        {},
        {"game_date": "2023-05-01"},
    ]
    duplicates = [
        {"game_pk": game, "pitch_number": 1} | change
        for game in (2, None)
        for change in date_changes
    ]
    feed = make_deliveries(
        spark,
        [
            {"zone": None},
            {},
            {"pitch_number": 1},
            {"pitch_number": 2, "zone": None},
            *duplicates,
        ],
    )
    original_first_copies = seasons.first_copies
    shuffled_games = set()

    def spy_first_copies(df, *args):
        shuffled_games.update(values(df, "game_pk"))
        return original_first_copies(df, *args)

    monkeypatch.setattr(seasons, "first_copies", spy_first_copies)
    summary = seasons.run_season_pipeline(feed, str(tmp_path))
    counts = values(
        summary,
        "season",
        "n_chunks",
        "n_landed",
        "n_combined",
        "n_cleaned",
        by="season",
    )
    assert counts == [(2023, 1, 2, 2, 2), (2024, 2, 8, 4, 1)] and shuffled_games == {
        2,
        None,
    }


def test_season_pipeline_writes_gzip_files_readable_by_standalone_stages(
    spark, tmp_path
):
    seasons.run_season_pipeline(
        make_deliveries(spark, [{}, {"events": "two\nlines"}, {"pitch_number": 1}]),
        str(tmp_path),
    )
    assert {
        path.suffix
        for stage in ("chunks", "seasons")
        for path in list_part_files(tmp_path / stage)
    } == {".gz"}
    chunks, seasons_dir, compacted, cleaned, quarantine = (
        str(tmp_path / name) for name in ("chunks", "seasons", "a", "b", "bad")
    )
    assert seasons.combine_chunks(spark, chunks, compacted, quarantine).rows == {
        2024: 2
    }
    assert seasons.clean_season_files(spark, seasons_dir, cleaned, quarantine) == {
        2024: 2
    }
    assert values(seasons.get_cleaned_table(spark, cleaned).read(), "events") == [
        None,
        "two\nlines",
    ]
