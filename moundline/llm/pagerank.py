"""Personalised PageRank over several graphs at once."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from moundline.operators.lookup import join_dimension
from moundline.sources.scratch import materialize, temporary_folder

# Number of iteration results to buffer before merging them into the running totals.
_STEPS_PER_TOTAL = 8


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return a materialized DataFrame of the PageRank ``mass`` for each ``node`` of each ``graph``.

    ``edges`` are distinct ``(graph, node, target)`` and ``seeds`` are ``(graph, node, mass)``. A node
    retains ``1 - damping`` of its incoming mass and splits the rest among its targets; dangling nodes
    drop the rest. Iteration stops once the residual is at most ``tolerance`` times the seed mass.

    Only the frontier is joined to the edges. To handle skew, a high-degree node's incoming mass is
    pre-aggregated before the shuffle, and ``join_dimension`` spreads its outgoing edges across tasks.
    """
    if not (0 < damping < 1 and 0 < tolerance < 1):
        raise ValueError("Damping and tolerance must lie between 0 and 1")
    keys = ["graph", "node"]

    def sum_mass_by_node(dfs: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*keys)
            .agg(F.sum("mass").alias("mass"))
        )

    with temporary_folder(edges.sparkSession, "pagerank") as scratch_dir:
        weighted_edges = join_dimension(
            edges, edges.groupBy(*keys).agg((damping / count("*")).alias("share")), keys
        )
        weighted_edges = materialize(weighted_edges, scratch_dir)
        frontier = materialize(
            seeds.select(*keys, (col("mass") * (1 - damping)).alias("mass")),
            scratch_dir,
        )
        partial_ranks = [frontier]
        for _ in range(math.ceil(math.log(tolerance, damping)) - 1):
            contributions = join_dimension(
                weighted_edges, frontier, keys, "inner"
            ).select(
                "graph",
                col("target").alias("node"),
                (col("mass") * col("share")).alias("mass"),
            )
            frontier = materialize(sum_mass_by_node([contributions]), scratch_dir)
            if frontier.isEmpty():
                break
            partial_ranks.append(frontier)
            if len(partial_ranks) > _STEPS_PER_TOTAL:
                partial_ranks = [
                    materialize(sum_mass_by_node(partial_ranks), scratch_dir)
                ]
        return materialize(sum_mass_by_node(partial_ranks))
