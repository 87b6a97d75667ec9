"""Builders for small test inputs. All players, games and values are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moundline.schema import DELIVERY_TYPES, to_ddl
from moundline.sources.tables import create_small_df

_DEFAULT_DELIVERY = {
    **dict.fromkeys(DELIVERY_TYPES),
    "received_at": datetime(2024, 5, 1, 20, tzinfo=timezone.utc),
    "game_pk": 1,
    "game_date": "2024-05-01",
    "at_bat_number": 1,
    "batter": 10,
    "pitcher": 20,
    "pitch_type": "FF",
    "zone": 5,
    "balls": 0,
    "strikes": 0,
    "description": "ball",
}


def make_deliveries(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Build one delivery per override of a default fastball, with sequential ``src_order`` and ``pitch_number``."""
    rows = [
        {**_DEFAULT_DELIVERY, "src_order": n, "pitch_number": n, **override}
        for n, override in enumerate(overrides, 1)
    ]
    return create_small_df(
        spark, [tuple(row.values()) for row in rows], to_ddl(DELIVERY_TYPES)
    )


def values(df: DataFrame, *columns: str, by: str | list[str] = "pitch_number") -> list:
    """Collect ``columns``, sorted on ``by``, as tuples (or as scalars for a single column)."""
    rows = df.orderBy(by).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def write_files(base_dir: Path, contents: Mapping[str, str]) -> str:
    """Write text files under ``base_dir``."""
    for name, text in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(text.encode())
    return str(base_dir)


def write_in_batches(data_dir: str, name: str, output_dir: Path, n_batches: int) -> str:
    """Split a table into ``n_batches`` files in a new directory, to be streamed one at a time."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    (output_dir / name).mkdir()
    for batch_index in range(n_batches):
        pq.write_table(
            table[batch_index::n_batches], output_dir / name / f"{batch_index}.parquet"
        )
    return str(output_dir / name)


def list_part_files(base_dir: Path) -> set[Path]:
    """Return the part files under ``base_dir``. Spark names them randomly, so a rewrite changes this set."""
    return set(base_dir.rglob("part-*"))


class Stopped(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs) -> None:
    """Raise ``Stopped``. Patch this over a function to simulate the job being killed there."""
    raise Stopped
