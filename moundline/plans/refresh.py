"""Incrementally merge a new download into stored tables.

Each job updates only the data affected by the download. Jobs are idempotent and can be safely
rerun after an interruption at any point.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when

from moundline.features.cleaning import (
    clean_pitches,
    first_copies,
    deduplicate_pitches,
    get_new_pitches,
    with_season,
    exclude_known_pitches,
)
from moundline.features.players import (
    STYLE_COLUMNS,
    TOTAL_COLUMNS,
    League,
    aggregate_pitcher_totals,
)
from moundline.features.season import build_season_features
from moundline.operators.columns import conform_to_schema, missing_columns, stack
from moundline.operators.dedupe import keep_last
from moundline.operators.lookup import filter_matching_rows, split_by_membership
from moundline.plans.seasons import get_feature_table
from moundline.schema import (
    CLEANED_TYPES,
    DELIVERY_TYPES,
    FEED_ORDER,
    MEASUREMENT_COLUMNS,
    PITCH_COLUMNS,
    PITCH_KEY,
    RAW_SEASON_TYPES,
    SEASON_KEY,
)
from moundline.sources.keyed_table import KeyedTable
from moundline.sources.scratch import materialize, temporary_folder
from moundline.sources.season_table import SeasonTable
from moundline.sources.tables import validate_deliveries


def get_raw_table(spark: SparkSession, folder: str) -> SeasonTable:
    """Return the raw Parquet season table in ``folder``, with one unfiltered row per pitch."""
    return SeasonTable(spark, folder, RAW_SEASON_TYPES)


def write_raw_seasons(feed: DataFrame, folder: str) -> None:
    """Initialize the raw season table from a feed, keeping the first record for each pitch."""
    pitches_df = first_copies(_conform_deliveries(feed), PITCH_KEY, FEED_ORDER)
    get_raw_table(feed.sparkSession, folder).write(with_season(pitches_df))


def merge_corrections(download: DataFrame, folder: str) -> DataFrame:
    """Upsert the download's latest record for each pitch into the raw season table.

    Columns present in the download overwrite stored values, even with nulls; missing columns are preserved.
    A corrected date can move a pitch to another season. Returns the key of every changed pitch,
    with ``outcome`` set to ``inserted`` or ``updated``.
    """
    table = get_raw_table(download.sparkSession, folder)
    table.recover()
    keys = list(PITCH_KEY)
    latest_df = materialize(
        keep_last(_conform_deliveries(download), keys, FEED_ORDER).select(
            *PITCH_COLUMNS
        )
    )
    matched_games_df, _ = split_by_membership(table.read(), latest_df, "game_pk")
    existing_df = filter_matching_rows(matched_games_df, latest_df, keys)
    existing_df = existing_df.select(
        *keys, col("season").alias("old_season"), struct(*PITCH_COLUMNS).alias("old")
    )

    preserved_columns = {
        name: col("old")[name] for name in missing_columns(download, PITCH_COLUMNS)
    }
    merged_df = with_season(
        latest_df.join(existing_df, keys, "left").withColumns(preserved_columns)
    )
    outcome = when(col("old").isNull(), "inserted").otherwise("updated")
    is_changed = ~struct(*PITCH_COLUMNS).eqNullSafe(col("old"))
    changes_df = materialize(
        merged_df.filter(is_changed).select(
            *RAW_SEASON_TYPES, "old_season", outcome.alias("outcome")
        )
    )

    seasons = _collect_seasons(changes_df, "season", "old_season")
    changed_games_df, other_games_df = split_by_membership(
        table.read(seasons), changes_df, "game_pk"
    )
    unchanged_df = changed_games_df.join(
        changes_df.select(*keys), keys, "left_anti"
    ).unionByName(other_games_df)
    table.rewrite(
        unchanged_df.unionByName(changes_df.select(*RAW_SEASON_TYPES)), seasons
    )
    return changes_df.select(*keys, "outcome")


def refresh_features(download: DataFrame, folder: str) -> DataFrame:
    """Insert a download's new pitches into the season feature table and return their keys.

    Existing pitches keep their values. Features are rebuilt only for seasons with new pitches.
    """
    table = get_feature_table(download.sparkSession, folder)
    table.recover()
    cleaned_df = materialize(clean_pitches(_conform_deliveries(download)))
    new_df = materialize(
        exclude_known_pitches(
            cleaned_df, table.read(_collect_seasons(cleaned_df, "season")), SEASON_KEY
        )
    )
    if seasons := _collect_seasons(new_df, "season"):
        pitches_df = table.read(seasons).select(*CLEANED_TYPES).unionByName(new_df)
        table.rewrite(build_season_features(pitches_df), seasons)
    return new_df.select(*SEASON_KEY)


def _conform_deliveries(download: DataFrame) -> DataFrame:
    return conform_to_schema(validate_deliveries(download), DELIVERY_TYPES)


def _collect_seasons(df: DataFrame, *columns: str) -> list[int]:
    """Return the sorted distinct years in ``columns``. There are few enough to collect safely."""
    return sorted(set().union(*df.agg(*map(collect_set, columns)).first()))


@dataclass(frozen=True)
class PitcherProfiles:
    """A pitcher profile table that is updated incrementally, without re-aggregating old pitches.

    Profiles store sums and counts alongside the means. A second table tracks which pitches they include.
    """

    spark: SparkSession
    folder: str

    @property
    def _pitches(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/pitches", PITCH_KEY)

    @property
    def _profiles(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/profiles", ["pitcher"])

    def start(self, feed: DataFrame) -> None:
        """Initialize the profiles from a feed."""
        self._add(0, deduplicate_pitches(feed))

    def refresh(self, download: DataFrame) -> None:
        """Add the download's new pitches to the profiles, then reclassify all pitchers against updated medians."""
        self._pitches.recover()
        self._profiles.recover()
        latest_version = self._pitches.latest()
        was_interrupted = latest_version > 0 and not self._profiles.has(latest_version)
        self._fold(latest_version)
        new_df = get_new_pitches(_conform_deliveries(download), self._pitches.read())
        if not (was_interrupted and new_df.isEmpty()):
            self._add(latest_version + 1, new_df)

    def read(self) -> DataFrame:
        """Return all profiles, with ``old_style`` and the number of pitches added by the last refresh (``n_new``)."""
        return self._profiles.read().select(
            "pitcher", "n_pitches", "n_new", "old_style", *STYLE_COLUMNS
        )

    def _add(self, version: int, pitches_df: DataFrame) -> None:
        self._pitches.upsert(
            version, pitches_df.select(*PITCH_KEY, "pitcher", *MEASUREMENT_COLUMNS)
        )
        self._fold(version)

    def _fold(self, version: int) -> None:
        """Merge the pitch table's latest changes into the profiles, unless this version is already applied."""
        if self._profiles.has(version):
            return
        totals_df = aggregate_pitcher_totals(self._pitches.changes())
        totals_df = totals_df.withColumns(
            {"n_new": col("n_pitches"), "old_style": lit(None).cast("string")}
        )
        if version > 0:
            old_df = self._profiles.read().select(
                "pitcher", *TOTAL_COLUMNS, col("pitcher_style").alias("old_style")
            )
            sums = (F.sum(name).alias(name) for name in (*TOTAL_COLUMNS, "n_new"))
            totals_df = (
                stack([old_df, totals_df])
                .groupBy("pitcher")
                .agg(*sums, F.max("old_style").alias("old_style"))
            )
        with temporary_folder(self.spark, "profiles") as scratch:
            self._profiles.upsert(
                version,
                League(materialize(totals_df.fillna({"n_new": 0}), scratch)).pitchers,
            )
