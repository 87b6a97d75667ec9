"""Top-k vector search over tiles, where each tile pairs one block of queries with one block of vectors."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from moundline.llm.batches import arrow_schema
from moundline.session import get_shuffle_partitions

# Number of vector components per block: 16 MB as doubles.
BLOCK_VALUES = 1 << 21
# Target limit on the number of results per tile.
_TILE_RESULTS = 1 << 21


class Hits(NamedTuple):
    """The top matches for one query within one tile."""

    query_id: int
    vec_ids: np.ndarray
    scores: np.ndarray


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))


def search_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[Hits]],
    *,
    k: int,
    score_type: str,
    best_first: Column,
    block_values: int,
) -> DataFrame:
    """Run ``search_fn`` on every tile and merge the hits into each query's top ``k``, breaking ties by lower id.

    Both inputs have ``vec_id`` and a ``values`` array, and are passed to ``search_fn`` sorted by id. They are
    hash-partitioned into blocks by id, so duplicate vectors spread evenly and neither side is broadcast.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    ddl = f"query_id bigint, vec_id bigint, score {score_type}"
    schema = arrow_schema(ddl)
    combined = queries.withColumn("is_query", lit(True)).unionByName(
        vectors.withColumn("is_query", lit(False))
    )
    combined, is_query = combined.dropna(subset=["vec_id"]), col("is_query")

    block_fraction = (size("values") + 1) / block_values
    block_counts = F.sum(
        when(is_query, greatest(block_fraction, lit(k / _TILE_RESULTS)))
    ), F.sum(when(~is_query, block_fraction))
    n_query_blocks, n_vector_blocks = (
        math.ceil(total or 1) for total in combined.agg(*block_counts).first()
    )
    n_vector_blocks = max(
        n_vector_blocks, spark.sparkContext.defaultParallelism // n_query_blocks
    )

    def assign_blocks(n_blocks: int, is_partitioned_side: Column) -> Column:
        hash_block = array(pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int"))
        return explode(
            when(is_partitioned_side, hash_block).otherwise(
                sequence(lit(0), lit(n_blocks - 1))
            )
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        sides = [
            tile.filter(pc.field("is_query") == flag).sort_by("vec_id")
            for flag in (True, False)
        ]
        if not all(map(len, sides)):
            return schema.empty_table()
        query_ids, vec_ids, scores = zip(*search_fn(*sides))
        repeated_query_ids = np.repeat(query_ids, list(map(len, vec_ids)))
        return pa.table(
            [repeated_query_ids, np.concatenate(vec_ids), np.concatenate(scores)],
            schema=schema,
        )

    hits = (
        combined.withColumn("tile_row", assign_blocks(n_query_blocks, is_query))
        .withColumn("tile_column", assign_blocks(n_vector_blocks, ~is_query))
        # Tiles are compute-heavy for their size, so fix the partition count to prevent AQE coalescing.
        .repartition(get_shuffle_partitions(spark), "tile_row", "tile_column")
        .groupBy("tile_row", "tile_column")
        .applyInArrow(search_tile, ddl)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
