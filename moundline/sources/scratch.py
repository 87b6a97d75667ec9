"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, outlives any executor, lets each later reader prune columns, and
tells the optimizer its true size. Every folder here has a fresh random name, and only those
folders are ever removed.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from moundline.sources import files


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    fs, hadoop_path = files.get_fs_and_path(
        spark, tempfile.mkdtemp(prefix="moundline-")
    )
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(hadoop_path.toString())
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    scratch_dir = f"{_shared_root(spark)}/moundline-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield an empty shared directory that is deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir
    finally:
        fs, hadoop_path = files.get_fs_and_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``df`` to a new Parquet table, under ``scratch_dir`` if given, and read it back."""
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_dir(spark, 'table')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_bucketed(
    df: DataFrame, n_buckets: int, keys: Sequence[str], scratch_dir: str | None = None
) -> DataFrame:
    """Materialize ``df``, already in ``n_buckets`` partitions by ``keys``, preserving that partitioning on read."""
    spark = df.sparkSession
    table_name = f"moundline_{uuid.uuid4().hex}"
    fs, hadoop_path = files.get_fs_and_path(
        spark, f"{scratch_dir or create_scratch_dir(spark, 'table')}/{table_name}"
    )
    df.write.bucketBy(n_buckets, *keys).saveAsTable(
        table_name, "parquet", path=fs.makeQualified(hadoop_path).toString()
    )
    try:
        # Strip the table qualifier from the columns; otherwise a union would lose the partitioning.
        return spark.table(table_name).toDF(*df.columns)
    finally:
        # Bucketing requires a catalog table. It is external, so the files and the plan stay valid after the drop.
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_scratch(
    spark: SparkSession, build: Callable[[str], DataFrame]
) -> DataFrame:
    """Call ``build`` with a scratch directory, materialize its small result, and delete the large intermediates."""
    with temporary_folder(spark, "work") as scratch_dir:
        return materialize(build(scratch_dir))


class RollingCheckpoint(ExitStack):
    """Checkpoints an iterative job's state, deleting each checkpoint once the next has been written.

    Use as a context manager. The final checkpoint is deleted on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        super().__init__()
        self._spark = spark
        self._purpose = purpose

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, which may depend on the previous checkpoint, and read it back."""
        with ExitStack() as stack:
            checkpoint_df = materialize(
                df, stack.enter_context(temporary_folder(self._spark, self._purpose))
            )
            self.close()
            self.push(stack.pop_all())
        return checkpoint_df
