"""Connected components, computed from an edge list or by comparing members within candidate groups."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from moundline.llm.batches import iter_key_runs, rebatch_by_key
from moundline.operators.lookup import join_dimension
from moundline.sources.scratch import materialize

# Takes a tile's rows and returns a function mapping (row index, candidate indices) to a boolean mask of matches.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_LINK_SCHEMA = "id bigint, component bigint"
_MAX_LINKS_IN_MEMORY = 1 << 21


def connected_components(links_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each ``id`` in an edge list of two bigint columns to its ``component``, the lowest reachable id.

    Component roots are omitted from the result. Each iteration contracts every task's links into stars
    and then points each id at its grandparent (pointer jumping), halving long chains. Links are partitioned
    by their higher id to avoid skew on the root of a large star. Iterations are materialized in ``scratch_dir``.
    """
    return _contract_until_converged(
        links_df.mapInArrow(_contract_links, _LINK_SCHEMA), scratch_dir
    )


def _contract_until_converged(links_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Run the ``connected_components`` iterations on links that are already contracted within each task."""
    while True:
        sorted_df = links_df.repartition("id").sortWithinPartitions("id")
        stars_df = materialize(
            sorted_df.mapInArrow(_contract_sorted, _LINK_SCHEMA), scratch_dir
        )
        if _has_converged(stars_df):
            return stars_df
        grandparents_df = (
            stars_df.groupBy("id")
            .agg(F.min("component"))
            .toDF("component", "grandparent")
        )
        links_df = join_dimension(stars_df, grandparents_df, ["component"]).select(
            "id", coalesce("grandparent", "component").alias("component")
        )


def find_components_within_groups(
    members_df: DataFrame, features_df: DataFrame, matcher: Matcher, scratch_dir: str
) -> DataFrame:
    """Return the ``connected_components`` that an all-pairs comparison within each group would produce.

    ``members_df`` has columns ``(group, id, load)``, where the loads in one chunk of a group should sum to about 1.
    ``features_df`` holds the columns that ``matcher`` needs, keyed by ``id``. A task compares one tile of two
    chunks at a time and emits at most one link per member, rather than every matching pair.

    The first pass compares only adjacent chunks, which connects a group of similar members at linear cost.
    Members still outside the group's largest component are then compared with all its chunks, so no link is missed.
    """
    sizes_df = members_df.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("load")).alias("n_chunks")
    )
    sizes_df = materialize(sizes_df.filter("size > 1").drop("size"), scratch_dir)
    members_df = join_dimension(members_df, sizes_df, ["group"], "inner")
    components_df = _contract_until_converged(
        _compare_within_tiles(_build_adjacent_tiles(members_df), features_df, matcher),
        scratch_dir,
    )

    spans_multiple_tiles = col("n_chunks") > 2
    if sizes_df.filter(spans_multiple_tiles).isEmpty():
        return components_df
    assigned_df = join_dimension(
        members_df.filter(spans_multiple_tiles), components_df, ["id"]
    )
    assigned_df = materialize(
        assigned_df.withColumn("component", coalesce("component", "id")), scratch_dir
    )
    return _contract_until_converged(
        components_df.union(
            _compare_within_tiles(
                _build_remaining_tiles(assigned_df), features_df, matcher
            )
        ),
        scratch_dir,
    )


def _assign_chunk(n_chunks: Column) -> Column:
    return pmod(xxhash64("id"), n_chunks)


def _build_adjacent_tiles(members_df: DataFrame) -> DataFrame:
    """Assign members to tiles so that tile t of a group contains chunks t and t + 1."""
    chunk = _assign_chunk(col("n_chunks"))
    last_tile = greatest(col("n_chunks") - 2, lit(0))
    tile_indices = sequence(greatest(chunk - 1, lit(0)), least(chunk, last_tile))
    return members_df.withColumn("number", explode(tile_indices)).select(
        "id", xxhash64("group", "number").alias("tile")
    )


def _build_remaining_tiles(assigned_df: DataFrame) -> DataFrame:
    """Chunk members inside and outside each group's largest component separately; tile all pairs except inside-inside."""
    counts_df = assigned_df.groupBy("group", "component").agg(
        count("*").alias("size"), F.sum("load").alias("load")
    )
    largest = F.max(struct("size", "component", "load"))
    groups_df = counts_df.groupBy("group").agg(
        count("*").alias("n_components"),
        largest["component"].alias("main"),
        greatest(ceil(F.sum("load") - largest["load"]), lit(1)).alias("n_outside"),
        ceil(largest["load"]).alias("n_inside"),
    )
    is_inside = col("component") == col("main")
    n_outside = col("n_outside")
    n_inside = col("n_inside")
    chunk = when(is_inside, n_outside + _assign_chunk(n_inside)).otherwise(
        _assign_chunk(n_outside)
    )
    partner_chunks = sequence(
        lit(0), when(is_inside, n_outside).otherwise(n_outside + n_inside) - 1
    )
    chunk_pairs_df = join_dimension(
        assigned_df, groups_df.filter("n_components > 1"), ["group"], "inner"
    ).select(
        "group", "id", chunk.alias("chunk"), explode(partner_chunks).alias("partner")
    )
    tile_id = xxhash64("group", least("chunk", "partner"), greatest("chunk", "partner"))
    return chunk_pairs_df.select("id", tile_id.alias("tile"))


def _compare_within_tiles(
    tiles_df: DataFrame, features_df: DataFrame, matcher: Matcher
) -> DataFrame:
    def find_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            roots = [
                start
                + _find_component_roots(
                    end - start, matcher(batch.slice(start, end - start))
                )
                for start, end in iter_key_runs(batch["tile"].to_numpy())
            ]
            ids = batch["id"].to_numpy()
            yield _build_link_batch(ids, ids[np.concatenate(roots)])

    sorted_tiles_df = (
        join_dimension(tiles_df, features_df, ["id"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    # Fuse both steps into one mapInArrow call; a second call would keep an extra Python worker alive per task.
    return sorted_tiles_df.mapInArrow(
        lambda batches: _contract_links(find_tile_links(batches)), _LINK_SCHEMA
    )


def _find_component_roots(
    n_rows: int, match_fn: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest row index reachable from each row. Each row is compared only with unvisited rows."""
    roots = np.arange(n_rows)
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_match = match_fn(frontier.pop(), unvisited)
            frontier.extend(unvisited[is_match])
            roots[unvisited[is_match]] = root
            unvisited = unvisited[~is_match]
    return roots


def _build_link_batch(ids: np.ndarray, components: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "component": components}).filter(
        ids != components
    )


def _contract_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _contract_links(rebatch_by_key(batches, "id"))


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract links into star graphs with the same connectivity, buffering a bounded number at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_LINKS_IN_MEMORY:
            yield _to_stars(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _to_stars(pa.concat_batches(buffer))


def _to_stars(links: pa.RecordBatch) -> pa.RecordBatch:
    ids, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in links.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return _build_link_batch(ids, ids[roots])


def _has_converged(stars_df: DataFrame) -> bool:
    """Check that no id has multiple parents, or both a parent and a child."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, id, true, component, false) AS (id, has_parent)"
    )
    return (
        endpoints_df.groupBy("id")
        .agg((bool_or("has_parent") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
