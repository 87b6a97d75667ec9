"""SparkSession configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A single job overflows the default codegen cache, forcing evicted classes to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``.

    These settings do not affect results, so the library also works with your own session.
    """
    builder = SparkSession.builder.appName("moundline").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless a limit is already configured.

    With wide rows, a default batch is tens of megabytes, and each task holds several copies off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], object], max_workers: int | None = None
) -> list:
    """Run independent jobs concurrently so that a small job does not leave the cluster idle.

    Returns results in submission order. Each job inherits the caller's job group and scheduler pool.
    If set, ``max_workers`` limits the number of concurrent jobs.
    """
    with ThreadPoolExecutor(max_workers or len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
