"""Test that streaming jobs match batch results despite out-of-order batches and mid-batch failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from moundline.plans.seasons import write_season_features
from moundline.queries import streams_sql
from moundline.sources import files
from moundline.streaming.ingest import ChunkMerger
from moundline.streaming.players import BatterForm, LivePitcherProfiles
from tests.builders import Stopped, make_deliveries, values, write_files
from tests.compare import assert_same_rows, run_sql


def _stop_before_commit(
    monkeypatch, job, streams, table: str, version: int = 1
) -> None:
    """Run the job and inject a failure between writing a table version and writing its commit marker."""
    original_write_text = files.write_text

    def fail_on_commit_marker(spark, path, text=""):
        if f"/{table}/" in path and path.endswith(f"/_APPLIED_{version}"):
            raise Stopped
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(files, "write_text", fail_on_commit_marker)
        job.catch_up(*streams)


def _uncommit_last_batch(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the last batch was written."""
    latest_commit = max((job_dir / "checkpoint" / "commits").glob("[0-9]*"))
    latest_commit.unlink()
    latest_commit.with_name(f".{latest_commit.name}.crc").unlink(missing_ok=True)


def test_deduplication_prefers_first_chunk_by_name_even_if_it_arrives_last(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines = (
        pq.read_table(f"{odd_dir}/chunk_lines.parquet")
        .to_pandas()
        .sort_values("line_no")
    )
    chunks = sorted(
        lines.groupby("file_path")["line_text"].agg("\n".join).items(), reverse=True
    )
    job = ChunkMerger(
        spark,
        str(tmp_path / "job"),
        write_files(tmp_path / "chunks", dict(chunks[:-2])),
    )
    job.catch_up(job.arrivals())
    write_files(tmp_path / "chunks", dict(chunks[-2:]))
    _stop_before_commit(monkeypatch, job, [job.arrivals()], "seasons")
    assert_same_rows(
        job.catch_up(job.arrivals()), run_sql(odd_dir, streams_sql.COMBINED_CHUNKS)
    )
    rejected = values(job.quarantine(), "file_path", "line_no", by="line_no")
    assert 0 < len(rejected) == len(set(rejected))


def _merge_batches(spark, job, batches: list[list[dict]]):
    for version, batch in enumerate(batches):
        job.merge(job.prepare(make_deliveries(spark, batch)), version)
    return job.result()


def test_pitcher_profile_excludes_superseded_records(spark, tmp_path):
    initial_batch = [
        {"release_speed": 90.1},
        {"release_speed": 1e30},
        {"pitch_type": "KN"},
        {"pitcher": 99},
    ]
    corrections = [
        {"pitch_number": number, "game_date": "2024-04-30"} for number in (2, 3, 4)
    ]
    profiles_df = _merge_batches(
        spark, LivePitcherProfiles(spark, str(tmp_path)), [initial_batch, corrections]
    )
    assert values(
        profiles_df, "n_pitches", "pitcher_avg_velo", "repertoire", by="pitcher"
    ) == [(4, 90.1, "FF")]


@pytest.mark.parametrize("n_lost", [1, 150], ids=["within_reserve", "beyond_reserve"])
def test_batter_rolling_window_backfills_when_recent_pitches_are_retracted(
    spark, tmp_path, n_lost
):
    initial_batch = [
        *[{}] * 150,
        {"description": "swinging_strike", "zone": 3},
        *[{}] * (99 + n_lost),
    ]
    corrections = [
        {"pitch_number": 200 + n, "game_date": "2024-04-30", "batter": None}
        for n in range(n_lost)
    ]
    old_pitches = [
        {
            "game_pk": 2,
            "game_date": "2020-05-01",
            "description": "swinging_strike",
            "zone": 3,
        }
    ] * 60
    form_df = _merge_batches(
        spark,
        BatterForm(spark, str(tmp_path)),
        [initial_batch, corrections + old_pitches],
    )
    columns = ("batter", "n_pitches", "batter_rolling_whiff_rate", "batter_weak_zone")
    assert values(form_df, *columns, by="batter") == [(10, 310, 0.01, 3)]
