"""Pitcher tendencies and batter performance. Every report takes the output of ``deduplicate_pitches``.

Pitches are pre-aggregated to a few rows per player before any window or join, so even a player
with a third of all pitches causes no data skew downstream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    greatest,
    inline,
    lag,
    lead,
    lit,
    percentile_approx,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from moundline import rules
from moundline.features.history import add_previous_pitch
from moundline.features.players import (
    League,
    add_weak_zone,
    compute_batter_weak_zones,
    aggregate_pitcher_totals,
)
from moundline.functions import pitch
from moundline.functions.common import share_of_group, group_total
from moundline.operators.lookup import join_dimension
from moundline.operators.markov import compute_absorption_probabilities
from moundline.operators.ridge import fit_crossed_effects
from moundline.operators.vocabulary import build_vocabulary, encode
from moundline.schema import AT_BAT_KEY, BASE_RUNNER_COLUMNS, MEASUREMENT_COLUMNS
from moundline.sources.scratch import materialize

PERCENTILES = (5, 25, 50, 75, 95)
# A percentile's rank error is at most the number of readings divided by this value.
_PERCENTILE_ACCURACY = 1000

# A pattern is frequent if it accounts for at least 1 / MIN_SUPPORT_DENOMINATOR of all three-pitch sequences.
MIN_SUPPORT_DENOMINATOR = 5000

# The at-bat outcomes whose probabilities are reported.
AT_BAT_OUTCOMES = ("strikeout", "walk")

# Ridge penalty: shrinks a player's effect as much as adding this many pitches at the league whiff rate would.
WHIFF_PENALTY = 100.0


def repertoires(pitches: DataFrame) -> DataFrame:
    """Return each non-null pitcher's pitch types, with their class codes, shares and first and last dates."""
    counts = materialize(
        pitches.groupBy("pitcher", "pitch_type").agg(
            count("*").alias("n_pitches"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    vocabulary = build_vocabulary(counts, ["pitch_type"])
    encoded = encode(
        counts.dropna(subset=["pitcher"]), vocabulary, {"pitch_type": "class_code"}
    )
    share = share_of_group("n_pitches", "pitcher").alias("share")
    return encoded.select(
        "pitcher",
        "pitch_type",
        "class_code",
        "n_pitches",
        share,
        "first_date",
        "last_date",
    )


def transitions(pitches: DataFrame) -> DataFrame:
    """Compute each pitcher's pitch-type transition shares, alongside the league share for the same transition."""
    keys = ["prev_pitch_type", "pitch_type"]
    counts = materialize(
        add_previous_pitch(pitches)
        .groupBy("pitcher", *keys)
        .agg(count("*").alias("n_pitches"))
    )
    league = counts.groupBy(*keys).agg(F.sum("n_pitches").alias("n"))
    league = league.select(
        *keys, share_of_group("n", "prev_pitch_type").alias("league_share")
    )
    by_pitcher = counts.dropna(subset=["pitcher"]).withColumn(
        "share", share_of_group("n_pitches", "pitcher", "prev_pitch_type")
    )
    return join_dimension(by_pitcher, league, keys)


def mix_by_situation(pitches: DataFrame) -> DataFrame:
    """Compute fastball, chase and whiff shares over a cube of four game-situation dimensions."""
    home = col("home_score")
    away = col("away_score")
    dimensions = {
        "stage": when(pitch.is_late_inning(), "late").otherwise("early"),
        "runners": when(greatest(*BASE_RUNNER_COLUMNS) == 1, "on").otherwise("empty"),
        "leader": when(home > away, "home")
        .when(home < away, "away")
        .when(home == away, "tied")
        .otherwise("unknown"),
        "strike_state": when(pitch.has_two_strikes(), "two").otherwise("other"),
    }
    conditions = {
        "ff_share": pitch.is_fastball(),
        "chase_share": pitch.is_chase(),
        "whiff_share": pitch.is_whiff(),
    }
    # The cube expands its input 16 times, so pre-aggregate the pitches to at most 32 situations first.
    situations = pitches.groupBy(
        *(dimension.alias(name) for name, dimension in dimensions.items())
    ).agg(
        count("*").alias("n"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    shares = ((F.sum(name) / F.sum("n")).alias(name) for name in conditions)
    return (
        situations.cube(*dimensions)
        .agg(F.sum("n").alias("n_pitches"), *shares)
        .fillna("all")
    )


def weak_zone_targeting(pitches: DataFrame, scratch: str | None = None) -> DataFrame:
    """Compute how often each pitcher targets the batter's weak zone, and whiff rates, with and without two strikes."""
    pitches = materialize(
        pitches.select("pitcher", "batter", "zone", "strikes", "description"), scratch
    )
    matchups = add_weak_zone(
        pitches.dropna(subset=["pitcher", "batter"]),
        materialize(compute_batter_weak_zones(pitches)),
    )
    is_targeted = col("zone") == col("batter_weak_zone")
    whiff = pitch.is_whiff().cast("int")
    return matchups.groupBy(
        "pitcher", pitch.has_two_strikes().alias("two_strikes")
    ).agg(
        count("*").alias("n_pitches"),
        count_if(is_targeted).alias("n_targeted"),
        (count_if(is_targeted) / count("*")).alias("target_share"),
        avg(when(is_targeted, whiff)).alias("whiff_rate_targeted"),
        avg(when(~is_targeted, whiff)).alias("whiff_rate_other"),
    )


def style_matchups(pitches: DataFrame, scratch: str | None = None) -> DataFrame:
    """Compute each batter's whiffs per swing against each pitcher style and against all pitchers."""
    pitches = materialize(
        pitches.select("pitcher", "batter", "description", *MEASUREMENT_COLUMNS),
        scratch,
    )
    with_style = League(materialize(aggregate_pitcher_totals(pitches))).add_style(
        pitches.dropna(subset=["batter"])
    )
    counts = with_style.groupBy("batter", "pitcher_style").agg(
        count("*").alias("n_pitches"),
        count_if(pitch.is_swing()).alias("n_swings"),
        count_if(pitch.is_whiff()).alias("n_whiffs"),
    )
    overall_rate = try_divide(
        group_total("n_whiffs", "batter"), group_total("n_swings", "batter")
    )
    return counts.withColumns(
        {
            "whiffs_per_swing": try_divide("n_whiffs", "n_swings"),
            "batter_whiffs_per_swing": overall_rate,
        }
    )


def speed_spin_quantiles(
    pitches: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate speed and spin percentiles per season and pitch type using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]

    def summarize(measure: str) -> Column:
        return struct(
            lit(measure).alias("measure"),
            count(pitch.measurement_or_null(measure)).alias("n_readings"),
            percentile_approx(
                pitch.measurement_or_null(measure), fractions, _PERCENTILE_ACCURACY
            ).alias("estimates"),
        )

    grouped = pitches.groupBy(pitch.season().alias("season"), "pitch_type")
    measures = grouped.agg(
        array(*map(summarize, MEASUREMENT_COLUMNS)).alias("measures")
    ).select("*", inline("measures"))
    estimates = measures.select("*", posexplode("estimates").alias("place", "estimate"))
    pct = get(lit(list(percentiles)), "place").alias("pct")
    return estimates.select(
        "season", "pitch_type", "measure", pct, "n_readings", "estimate"
    )


def _lead_in_at_bat(value: Column, offset: int = 1) -> Column:
    """Return ``value`` from ``offset`` rows ahead for the same at-bat and pitcher; null across a pitch number gap."""
    at_bat_window = Window.partitionBy(*AT_BAT_KEY, "pitcher").orderBy("pitch_number")
    is_consecutive = (
        lead("pitch_number", offset).over(at_bat_window)
        == col("pitch_number").cast("bigint") + offset
    )
    return when(is_consecutive, lead(value, offset).over(at_bat_window))


def frequent_sequences(
    pitches: DataFrame, support_denominator: int = MIN_SUPPORT_DENOMINATOR
) -> DataFrame:
    """Find the (pitcher, three consecutive pitch types) patterns with support of at least ``1 / support_denominator``.

    Partial aggregation makes exact counts as cheap as a sketch, so ``n_runs`` is exact.
    """
    pitch_type = col("pitch_type")
    sequences = pitches.dropna(subset=["pitcher"]).select(
        "pitcher",
        pitch_type.alias("first_type"),
        _lead_in_at_bat(pitch_type).alias("second_type"),
        _lead_in_at_bat(pitch_type, 2).alias("third_type"),
    )
    counts = materialize(
        sequences.dropna(subset=["third_type"])
        .groupBy(*sequences.columns)
        .agg(count("*").alias("n_runs"))
    )
    return counts.filter(
        col("n_runs") * support_denominator >= counts.agg(F.sum("n_runs")).scalar()
    )


def count_outcome_chances(pitches: DataFrame) -> DataFrame:
    """Compute strikeout and walk probabilities per pitcher and count from the pitcher's count-to-count transitions."""
    n_strike_counts = rules.MAX_STRIKES + 1
    n_states = (rules.MAX_BALLS + 1) * n_strike_counts
    is_valid_count = col("balls").between(0, rules.MAX_BALLS) & col("strikes").between(
        0, rules.MAX_STRIKES
    )
    valid_df = pitches.filter(col("pitcher").isNotNull() & is_valid_count)
    valid_df = valid_df.withColumn(
        "state", col("balls") * n_strike_counts + col("strikes")
    )

    # Absorbing state 0 (target ``n_states``) covers every outcome not in AT_BAT_OUTCOMES.
    absorbing_state = n_states + array_position(
        lit(list(AT_BAT_OUTCOMES)), col("events")
    ).cast("int")
    transitions_df = valid_df.withColumn(
        "target", coalesce(absorbing_state, _lead_in_at_bat(col("state")))
    ).dropna(subset=["target"])
    return compute_absorption_probabilities(
        transitions_df, "pitcher", n_states, len(AT_BAT_OUTCOMES) + 1
    ).select(
        "pitcher",
        (col("state") / n_strike_counts).cast("int").alias("balls"),
        (col("state") % n_strike_counts).alias("strikes"),
        "n_moves",
        *(
            col("chances")[index].alias(f"p_{name}")
            for index, name in enumerate(AT_BAT_OUTCOMES, 1)
        ),
    )


def adjusted_whiff_rates(
    pitches: DataFrame, penalty: float = WHIFF_PENALTY
) -> DataFrame:
    """Compute raw and opponent-adjusted whiff rates for every batter and pitcher."""
    outcomes = pitches.withColumn("whiff", pitch.is_whiff().cast("int"))
    return fit_crossed_effects(
        outcomes, ("batter", "pitcher"), "whiff", penalty
    ).select(
        col("factor").alias("player_role"),
        col("level").alias("player"),
        col("n").alias("n_pitches"),
        col("raw_mean").alias("raw_rate"),
        col("adjusted_mean").alias("adjusted_rate"),
    )


def frequency_baseline(pitches: DataFrame) -> DataFrame:
    """Compute the accuracy of predicting the most frequent types from prior seasons, per season and ``basis``.

    The basis is the most specific level with any history: pitcher and count, then pitcher, then league.
    """
    keys_by_basis = {
        "pitcher_count": ["pitcher", "balls", "strikes"],
        "pitcher": ["pitcher"],
        "league": [],
    }
    grouped = pitches.groupBy(
        pitch.season().alias("season"), *keys_by_basis["pitcher_count"], "pitch_type"
    )
    counts = materialize(grouped.agg(count("*").alias("n")))

    joined = counts
    for basis, keys in keys_by_basis.items():
        joined = join_dimension(
            joined,
            _prior_season_top_types(counts, keys, f"{basis}_calls"),
            [*keys, "season"],
        )
    predictions = coalesce(*(f"{basis}_calls" for basis in keys_by_basis))
    basis = coalesce(
        *(when(col(f"{name}_calls").isNotNull(), name) for name in keys_by_basis)
    )

    def hit_percentage(is_hit: Column) -> Column:
        return 100 * F.sum(when(is_hit, col("n")).otherwise(0)) / F.sum("n")

    return (
        joined.filter(predictions.isNotNull())
        .groupBy("season", basis.alias("basis"))
        .agg(
            F.sum("n").alias("n_pitches"),
            hit_percentage(predictions[0] == col("pitch_type")).alias("top1_pct"),
            hit_percentage(array_contains(predictions, col("pitch_type"))).alias(
                "top3_pct"
            ),
        )
    )


def _prior_season_top_types(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the three most frequent pitch types from prior seasons, for each key and season with any history.

    Each key has one row per season and type. Cumulative counts only increase, so each type's maximum is its total.
    """
    season_window = Window.partitionBy(*keys).orderBy("season")
    season_counts = counts.groupBy(*keys, "season", "pitch_type").agg(
        F.sum("n").alias("n")
    )
    cumulative = season_counts.withColumn(
        "n", F.sum("n").over(Window.partitionBy(*keys, "pitch_type").orderBy("season"))
    )
    prior_counts = collect_list(struct(-col("n"), "pitch_type")).over(
        season_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_first_in_season = ~lag("season").over(season_window).eqNullSafe(col("season"))
    seasons = cumulative.withColumns(
        {"earlier": prior_counts, "opens_season": is_first_in_season}
    )
    top_types = F.slice(array_distinct(sort_array("earlier")["pitch_type"]), 1, 3)
    with_history = seasons.filter(col("opens_season") & (size("earlier") > 0))
    return with_history.select(*keys, "season", top_types.alias(output_col))
