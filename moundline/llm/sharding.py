"""Split a corpus into shards that preserve its source mix, using proportional stratified interleaving.

The rows of each source are ranked by a seeded hash. Row r of n gets the fractional rank (r + 1/2) / n,
so sorting all rows by it spreads every source evenly, and any contiguous range matches the source mix.
The sorted rows are then split into shards whose row counts differ by at most one.

Both rankings sort by a key that is uniform between 0 and 1. Each is therefore computed within equal-width
slices of that range and offset by the row counts of earlier slices, so no task sorts an entire source.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from moundline.operators.lookup import join_dimension
from moundline.session import get_shuffle_partitions
from moundline.sources.scratch import materialize, temporary_folder

_SLICES_PER_PARTITION = 4
# Limits the size of the slice counts table, which is broadcast.
_MAX_SLICES = 200_000
_HASH_BITS = 53


def assign_shards(
    docs: DataFrame, n_shards: int, *, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's 0-based ``shard`` and its ``slot``, a consecutive 0-based position within the shard.

    Nulls in ``by`` form their own stratum. Rows with a null or duplicate ``doc_id`` each get a
    slot, with ties broken by row content. Existing ``shard`` and ``slot`` columns are replaced,
    and empty input gives empty output. The result depends on the rows and the seed, not on partitioning.
    Output partitions are sorted, contiguous ranges of the global order.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    n_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    random_fraction = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _HASH_BITS)
        / 2.0**_HASH_BITS
    )
    row_struct = struct(
        *(docs[f"`{name}`"] for name in docs.drop("shard", "slot").columns)
    )
    randomized = docs.select(
        xxhash64(by).alias("stratum"),
        random_fraction.alias("fraction"),
        row_struct.alias("row"),
    )
    with temporary_folder(spark, "shuffled") as temp_dir:
        ranked = materialize(
            _compute_fractional_ranks(
                _add_slice(materialize(randomized, temp_dir), n_slices)
            )
        )

    sliced = _add_slice(ranked, n_slices)
    slice_window = Window.partitionBy("slice").orderBy("fraction", "stratum")
    sharded = (
        sliced.repartitionByRange("slice")
        .join(broadcast(_count_slice_rows(sliced)), "slice")
        .withColumn("position", col("before") + row_number().over(slice_window) - 1)
        .withColumn("shard", expr(f"CAST(position * {n_shards} DIV total AS int)"))
    )
    shard_start = expr(f"(shard * total + {n_shards - 1}) DIV {n_shards}")
    return sharded.select(
        "row.*", "shard", (col("position") - shard_start).alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_dir: str,
    n_shards: int,
    *,
    by: str = "source",
    seed: int = 0,
) -> None:
    """Write a new Parquet table partitioned by ``shard``. Each shard's files, sorted by name, are in slot order."""
    sharded = assign_shards(docs, n_shards, by=by, seed=seed)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _add_slice(df: DataFrame, n_slices: int) -> DataFrame:
    return df.withColumn("slice", floor(col("fraction") * n_slices))


def _count_slice_rows(df: DataFrame, *group_cols: str) -> DataFrame:
    """For each group and slice, count the group's rows in earlier slices (``before``) and overall (``total``)."""
    group_window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(group_window.orderBy("slice")) - col("count")
    counts = df.groupBy(*group_cols, "slice").count()
    return counts.select(
        *group_cols,
        "slice",
        offset.alias("before"),
        F.sum("count").over(group_window).alias("total"),
    )


def _compute_fractional_ranks(df: DataFrame) -> DataFrame:
    """Replace each row's random ``fraction`` with its fractional rank within its stratum."""
    slice_window = Window.partitionBy("stratum", "slice").orderBy(
        "fraction", _content_hash()
    )
    numbered = df.withColumn("nth", row_number().over(slice_window))
    with_counts = join_dimension(
        numbered, _count_slice_rows(df, "stratum"), ["stratum", "slice"]
    )
    return with_counts.select(
        "stratum",
        ((col("before") + col("nth") - 0.5) / col("total")).alias("fraction"),
        "row",
    )


def _content_hash() -> Column:
    """Hash ``row`` as JSON, since Spark cannot hash map columns."""
    return xxhash64(to_json("row"))
