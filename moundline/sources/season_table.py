"""Plain Parquet tables partitioned by season."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set

from moundline.schema import to_ddl
from moundline.sources import files
from moundline.sources.staging import Staging

_STAGING_DIR = "_rewrites"
_SEASONS_FILE = "_seasons.json"


@dataclass(frozen=True)
class SeasonTable:
    """A table with schema ``types``, partitioned as ``folder/season=<year>``. Not safe for concurrent writers."""

    spark: SparkSession
    folder: str
    types: Mapping[str, str]

    def read(self, seasons: Collection[int] | None = None) -> DataFrame:
        """Read the table, optionally pruning to the given season partitions."""
        df = (
            self.spark.read.schema(to_ddl(self.types))
            .parquet(self.folder)
            .select(*self.types)
        )
        return df if seasons is None else df.filter(col("season").isin(list(seasons)))

    def row_counts(self, seasons: Collection[int]) -> dict[int, int]:
        """Return the row count for each of the given seasons."""
        counts = dict(self.read(seasons).groupBy("season").count().collect())
        return {season: counts.get(season, 0) for season in sorted(seasons)}

    def write(self, df: DataFrame, seasons: Collection[int] = ()) -> list[int]:
        """Overwrite only the partitions present in ``df`` or listed in ``seasons``, and return those seasons."""
        df = df.select(*self.types)
        observation = Observation()
        writer = df.observe(
            observation, collect_set("season").alias("seasons")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "season"
        ).parquet(self.folder)
        written_seasons = set(observation.get["seasons"])
        for path in (
            f"{self.folder}/season={season}"
            for season in set(seasons) - written_seasons
        ):
            if files.exists(self.spark, path):
                df.drop("season").limit(0).write.mode("overwrite").parquet(path)
        return sorted(written_seasons.union(seasons))

    def rewrite(self, df: DataFrame, seasons: Collection[int]) -> None:
        """Overwrite seasons with data derived from this table, staging it so ``recover`` can resume the write."""

        def write_to_staging(staging_dir: str) -> None:
            df.select(*self.types).write.partitionBy("season").parquet(staging_dir)
            files.write_text(
                self.spark,
                f"{staging_dir}/{_SEASONS_FILE}",
                json.dumps(sorted(seasons)),
            )

        if seasons:
            self._staging.rewrite(write_to_staging)

    def recover(self) -> None:
        """Complete a rewrite that was interrupted after staging. Call before reading the table for an update."""
        self._staging.recover()

    @property
    def _staging(self) -> Staging:
        return Staging(self.spark, f"{self.folder}/{_STAGING_DIR}", self._apply)

    def _apply(self, staging_dir: str) -> None:
        seasons = json.loads(
            files.read_text(self.spark, f"{staging_dir}/{_SEASONS_FILE}")
        )
        self.write(SeasonTable(self.spark, staging_dir, self.types).read(), seasons)
