"""Cluster pitchers into archetypes using k-means on standardized mean speed and spin.

Centroids are initialized from the four median-split styles, so the result is at least as good as
that baseline, which random initialization would not guarantee. MLlib's DataFrame k-means does not
accept initial centroids, so each iteration is implemented as an aggregation.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    lit,
    stddev_pop,
    struct,
    transform,
)

from moundline import rules
from moundline.sources import files

CLUSTER_FEATURES = ("pitcher_avg_velo", "pitcher_avg_spin")
N_ARCHETYPES = len(rules.STYLES)

# Stop once an iteration reassigns at most this fraction of the pitchers to another cluster.
_CONVERGENCE_THRESHOLD = 0.005
# Squared distances below this are floating-point error between equal points.
_DISTANCE_EPSILON = 1e-20


@dataclass(frozen=True)
class Archetypes:
    """Each feature's mean and standard deviation, and the standardized centroids indexed by cluster number."""

    means: Sequence[float | None]
    spreads: Sequence[float | None]
    centres: Sequence[Sequence[float]]

    @classmethod
    def fit(cls, pitchers: DataFrame) -> Archetypes:
        """Cluster a materialized DataFrame of classified pitchers. Clusters are numbered by mean speed, then spin."""
        means, stddevs = pitchers.agg(
            array(*map(avg, CLUSTER_FEATURES)),
            array(*map(stddev_pop, CLUSTER_FEATURES)),
        ).first()
        points = pitchers.select(
            "pitcher_style", _standardize_features(means, stddevs).alias("point")
        )
        mean_point = array(
            *(avg(col("point")[axis]) for axis in range(len(CLUSTER_FEATURES)))
        ).alias("middle")
        centroids = sorted(
            row.middle
            for row in points.groupBy("pitcher_style").agg(mean_point).collect()
        )

        prev_centroids = None
        # Every iteration that reassigns a pitcher reduces the within-cluster variance, so the loop converges.
        while centroids:
            if len(centroids) < N_ARCHETYPES and (
                farthest_point := _find_farthest_point(points, centroids)
            ):
                centroids, prev_centroids = [*centroids, farthest_point], None
            cluster = _nearest_centre(centroids)["cluster_no"]
            is_reassigned = (
                lit(True)
                if prev_centroids is None
                else _nearest_centre(prev_centroids)["cluster_no"] != cluster
            )
            counts = count("*").alias("n"), count_if(is_reassigned).alias("n_moved")
            clusters = sorted(
                points.groupBy(cluster).agg(mean_point, *counts).collect()
            )
            if sum(row.n_moved for row in clusters) <= _CONVERGENCE_THRESHOLD * sum(
                row.n for row in clusters
            ):
                # ``centroids`` holds the means of the clusters assigned by ``prev_centroids``.
                return cls(
                    means,
                    stddevs,
                    [
                        centroid
                        for _, centroid in sorted(zip(centroids, prev_centroids))
                    ],
                )
            centroids, prev_centroids = [row.middle for row in clusters], (
                centroids if len(clusters) == len(centroids) else None
            )
        return cls(means, stddevs, [])

    def assign(self, pitchers: DataFrame) -> DataFrame:
        """Add each pitcher's ``cluster_no``."""
        cluster = (
            _nearest_centre(self.centres)["cluster_no"]
            if self.centres
            else lit(None).cast("int")
        )
        points = pitchers.withColumn(
            "point", _standardize_features(self.means, self.spreads)
        )
        return points.withColumn("cluster_no", cluster).drop("point")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and centroids to a single JSON file."""
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Archetypes:
        """Load a model written by ``save``."""
        return cls(**json.loads(files.read_text(spark, path)))


def _standardize_features(
    means: Sequence[float | None], stddevs: Sequence[float | None]
) -> Column:
    """Return a pitcher's features as an array of z-scores. A constant or all-null feature maps to 0."""
    feature_stats = zip(CLUSTER_FEATURES, means, stddevs)
    return array(
        *(
            (col(feature) - mean) / stddev if stddev else lit(0.0)
            for feature, mean, stddev in feature_stats
        )
    )


def _nearest_centre(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the squared ``distance`` and ``cluster_no`` of the centroid nearest to ``point``.

    Ties are broken by centroid coordinates, so they do not depend on cluster numbering.
    """

    def build_candidate(centroid: Column, cluster_no: Column) -> Column:
        distance = sum(
            (col("point")[axis] - centroid[axis]) ** 2
            for axis in range(len(CLUSTER_FEATURES))
        )
        return struct(
            distance.alias("distance"),
            centroid.alias("centre"),
            cluster_no.alias("cluster_no"),
        )

    return array_min(
        transform(lit([list(centroid) for centroid in centroids]), build_candidate)
    )


def _find_farthest_point(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or None if every point coincides with a centroid."""
    distance, point = points.agg(
        F.max(struct(_nearest_centre(centroids)["distance"], "point"))
    ).first()[0]
    return point if distance > _DISTANCE_EPSILON else None
