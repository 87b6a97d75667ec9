"""Streaming jobs that incrementally maintain at-bat sequences, batter form and pitcher profiles.

Each micro-batch updates only the affected at-bats and players. Player rows store small partial aggregates
alongside the metrics, and each batch applies signed deltas to them, so cost does not grow with player history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    floor,
    greatest,
    inline,
    lit,
    log10,
    size,
    sort_array,
    struct,
    when,
)

from moundline import rules
from moundline.features.players import (
    TOTAL_COLUMNS,
    pitcher_metric_means,
    pitch_contributions,
    weak_zone_aggregates,
    whiff_zone,
)
from moundline.functions import pitch
from moundline.operators.dedupe import keep_last
from moundline.operators.lookup import join_dimension
from moundline.schema import AT_BAT_KEY, MASTER_ORDER, MEASUREMENT_COLUMNS, PITCH_KEY
from moundline.sources.scratch import materialize, temporary_folder
from moundline.streaming.job import PitchJob


class AtBatSequences(PitchJob):
    """Maintains each at-bat's pitch type sequence, last pitch and completion status."""

    pitch_columns = ("pitch_type", "zone", "events")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.at_bats = self.table("at_bats", AT_BAT_KEY)

    def merge(self, batch_df: DataFrame, version: int) -> None:
        self.merge_pitches(batch_df, version)
        entry = struct(
            "game_date",
            "pitch_number",
            "pitch_type",
            "zone",
            col("events").isNotNull().alias("ends"),
        )
        by_at_bat = self.pitches.touched(AT_BAT_KEY).groupBy(*AT_BAT_KEY)
        sequences_df = by_at_bat.agg(
            count("*").alias("n_pitches"),
            sort_array(collect_list(entry)).alias("pitches"),
        )

        last_pitch = element_at("pitches", -1)
        pitch_numbers = col("pitches.pitch_number")
        is_contiguous = (array_min(pitch_numbers) == 1) & (
            array_max(pitch_numbers) == col("n_pitches")
        )
        summary_df = sequences_df.select(
            *AT_BAT_KEY,
            "n_pitches",
            array_join("pitches.pitch_type", ">").alias("type_sequence"),
            last_pitch["pitch_type"].alias("last_pitch_type"),
            last_pitch["zone"].alias("last_zone"),
            (is_contiguous & last_pitch["ends"]).alias("is_complete"),
        )
        self.at_bats.upsert(version, summary_df)

    def result(self) -> DataFrame:
        return self.at_bats.read()


class BatterForm(PitchJob):
    """Maintains each batter's weak zone and rolling whiff rate (last 100 pitches in master table order).

    Each batter row buffers twice the window size, so older pitches can refill the window when corrections
    retract recent ones. The full pitch history is rescanned only when a batter's buffer can no longer fill it.
    """

    pitch_columns = ("batter", "whiff_zone")
    _RECENT = (*MASTER_ORDER, "whiff_zone")
    _SPAN = rules.MASTER_WHIFF_RATE.span

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.batters = self.table("batters", ["batter"])

    def prepare(self, feed_df: DataFrame) -> DataFrame:
        return super().prepare(feed_df.withColumn("whiff_zone", whiff_zone()))

    def merge(self, batch_df: DataFrame, version: int) -> None:
        changes_df = self.merge_pitches(batch_df, version).dropna(subset=["batter"])
        counts_df = changes_df.select("batter", "whiff_zone", col("sign").alias("n"))
        recent_df = changes_df.filter(col("sign") > 0).select("batter", *self._RECENT)
        with temporary_folder(self.spark, "batters") as scratch_dir:
            if version > 0:
                state_df = materialize(
                    self.batters.lookup(changes_df, ["batter"]), scratch_dir
                )
                counts_df = counts_df.unionByName(
                    state_df.select("batter", inline("tallies"))
                )
                recent_df = self._latest_known(
                    recent_df, state_df, changes_df, scratch_dir
                )
            self.batters.upsert(
                version,
                self._weak_zones(counts_df).join(
                    self._form(recent_df), "batter", "left"
                ),
            )

    def result(self) -> DataFrame:
        batters_df = self.batters.read().filter(col("n_pitches") > 0)
        return batters_df.select(
            "batter",
            "n_pitches",
            "last_date",
            "batter_rolling_whiff_rate",
            "batter_weak_zone",
        )

    def _latest_known(
        self,
        added_df: DataFrame,
        state_df: DataFrame,
        changes_df: DataFrame,
        scratch_dir: str,
    ) -> DataFrame:
        """Return each changed batter's latest contiguous pitches: the full history or at least one full window."""
        retracted_df = changes_df.filter(col("sign") < 0)
        retained_df = state_df.select("batter", inline("recent")).join(
            retracted_df, list(PITCH_KEY), "left_anti"
        )
        # Skip added pitches that predate a truncated buffer: their position among the evicted pitches is unknown.
        truncated_df = state_df.filter(col("n_pitches") > size("recent"))
        joined_df = join_dimension(
            added_df,
            truncated_df.select("batter", array_min("recent").alias("oldest")),
            ["batter"],
        )
        cutoff = col("oldest").dropFields("whiff_zone")
        in_range_df = joined_df.filter(
            col("oldest").isNull() | (struct(*MASTER_ORDER) >= cutoff)
        ).drop("oldest")
        buffer_df = materialize(in_range_df.unionByName(retained_df), scratch_dir)

        full_window_df = (
            buffer_df.groupBy("batter").count().filter(col("count") >= self._SPAN)
        )
        underfilled_df = materialize(
            truncated_df.select("batter").join(full_window_df, "batter", "left_anti"),
            scratch_dir,
        )
        if underfilled_df.isEmpty():
            return buffer_df
        history_df = join_dimension(
            self.pitches.read(), underfilled_df, ["batter"], "inner"
        ).select(*buffer_df.columns)
        return buffer_df.join(underfilled_df, "batter", "left_anti").unionByName(
            history_df
        )

    @staticmethod
    def _weak_zones(counts_df: DataFrame) -> DataFrame:
        zone_counts_df = counts_df.groupBy("batter", "whiff_zone").agg(
            F.sum("n").alias("n")
        )
        partial_counts = collect_list(struct("whiff_zone", "n")).alias("tallies")
        return zone_counts_df.groupBy("batter").agg(
            *weak_zone_aggregates(), partial_counts
        )

    def _form(self, pitches_df: DataFrame) -> DataFrame:
        latest_df = keep_last(pitches_df, ["batter"], MASTER_ORDER, 2 * self._SPAN)
        pitches_desc = sort_array(collect_list(struct(*self._RECENT)), asc=False)
        batters_df = latest_df.groupBy("batter").agg(
            F.max("game_date").alias("last_date"), pitches_desc.alias("recent")
        )
        whiff_zones = F.slice("recent.whiff_zone", 1, self._SPAN)
        rate = pitch.rate_with_fallback(
            rules.MASTER_WHIFF_RATE, size(array_compact(whiff_zones)), size(whiff_zones)
        )
        return batters_df.withColumn("batter_rolling_whiff_rate", rate)


class LivePitcherProfiles(PitchJob):
    """Maintains each pitcher's mean velocity and spin rate, fastball usage and repertoire."""

    pitch_columns = ("pitcher", "pitch_type", *MEASUREMENT_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.pitchers = self.table("pitchers", ["pitcher"])

    def merge(self, batch_df: DataFrame, version: int) -> None:
        changes_df = self.merge_pitches(batch_df, version).dropna(subset=["pitcher"])
        # Sum extreme outliers separately so that retracting one leaves no residual floating-point error.
        magnitude = floor(
            log10(greatest(*map(F.abs, MEASUREMENT_COLUMNS), lit(1.0))) / 5
        ).alias("magnitude")
        deltas = (
            (col("sign") * value).alias(name)
            for name, value in pitch_contributions().items()
        )
        contributions_df = changes_df.select(
            "pitcher", "pitch_type", magnitude, *deltas
        )
        if version > 0:
            state_df = self.pitchers.lookup(changes_df, ["pitcher"])
            contributions_df = contributions_df.unionByName(
                state_df.select("pitcher", inline("tallies"))
            )

        sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
        subtotals_df = contributions_df.groupBy(
            "pitcher", "pitch_type", "magnitude"
        ).agg(*sum_exprs)
        nonempty_subtotal = when(
            col("n_pitches") > 0, struct("pitch_type", "magnitude", *TOTAL_COLUMNS)
        )
        by_pitcher = (
            subtotals_df.select("pitcher", nonempty_subtotal.alias("tally"))
            .select("*", "tally.*")
            .groupBy("pitcher")
        )
        n_fastballs = F.sum(pitch.is_fastball().cast("int") * col("n_pitches"))
        profiles_df = by_pitcher.agg(
            *sum_exprs,
            pitch.rate_with_fallback(
                rules.MASTER_FF_USAGE, n_fastballs, F.sum("n_pitches")
            ).alias("pitcher_ff_usage"),
            array_join(sort_array(collect_set("pitch_type")), ",").alias("repertoire"),
            collect_list("tally").alias("tallies"),
        )
        self.pitchers.upsert(version, profiles_df.withColumns(pitcher_metric_means()))

    def result(self) -> DataFrame:
        pitchers_df = self.pitchers.read().filter(col("n_pitches") > 0)
        return pitchers_df.select(
            "pitcher",
            "n_pitches",
            *pitcher_metric_means(),
            "pitcher_ff_usage",
            "repertoire",
        )
