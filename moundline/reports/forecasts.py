"""Evaluate an external pitch-type model's forecast log against the actual pitches.

``pitches`` is the output of ``deduplicate_pitches``. Masking zeroes the probabilities of pitch types
outside the pitcher's repertoire; a null or unknown pitcher has an empty repertoire.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    least,
    lit,
    struct,
    try_divide,
)

from moundline import rules
from moundline.functions import pitch, probabilities
from moundline.functions.common import (
    constant_array,
    holds,
    share_where,
    share_of_group,
    translate,
)
from moundline.functions.probabilities import describe_accuracy, hit_percentages
from moundline.models.evaluation import build_allowed_classes
from moundline.operators.dedupe import keep_first
from moundline.operators.lookup import join_dimension
from moundline.operators.sampling import sample_exact
from moundline.schema import PITCH_KEY
from moundline.sources.scratch import materialize, temporary_folder

log = logging.getLogger(__name__)

N_BANDS = 10
# Prevents floating-point error from pushing a confidence exactly on a band boundary into the lower band.
_BAND_EPSILON = 1e-9


def class_code(pitch_type: Column) -> Column:
    """Return a pitch type's index in the probability array, or null if it is not a model class."""
    return translate(
        pitch_type, {name: code for code, name in enumerate(rules.FORECAST_CLASSES)}
    ).cast("int")


def class_name(code: Column) -> Column:
    """Return the pitch type for an index in the probability array."""
    return get(constant_array(rules.FORECAST_CLASSES), code)


def is_usable() -> Column:
    """Check whether a forecast has one valid probability per class."""
    return probabilities.is_valid_probability_array(
        col("probabilities"), len(rules.FORECAST_CLASSES)
    )


def filter_usable_forecasts(forecasts: DataFrame) -> DataFrame:
    """Filter to valid forecasts and deduplicate by ``forecast_id``, keeping the earliest ``scored_at``."""
    return keep_first(forecasts.filter(is_usable()), ["forecast_id"], ["scored_at"])


def report_unusable(forecasts: DataFrame) -> int:
    """Log and return the number of distinct forecasts with an invalid probability array."""
    n_invalid = forecasts.filter(~is_usable()).select("forecast_id").distinct().count()
    log.info("%d forecasts have an unusable probability list", n_invalid)
    return n_invalid


def add_mask(forecasts: DataFrame, pitches: DataFrame) -> DataFrame:
    """Add the class codes in the pitcher's repertoire (``allowed``) and the ``masked`` probabilities."""
    joined = join_dimension(
        forecasts,
        build_allowed_classes(pitches, "pitch_type", rules.FORECAST_CLASSES),
        ["pitcher"],
    )
    return joined.withColumn(
        "masked", probabilities.mask_classes(col("probabilities"), col("allowed"))
    )


def masked_forecasts(forecasts: DataFrame, pitches: DataFrame) -> DataFrame:
    """Mask each valid forecast to its pitcher's repertoire and normalize it to sum to one."""
    return add_mask(filter_usable_forecasts(forecasts), pitches).select(
        "forecast_id",
        coalesce(array_size("allowed"), lit(0)).alias("n_allowed"),
        probabilities.sum_probabilities(col("masked")).alias("kept_mass"),
        probabilities.normalize_probabilities(col("masked")).alias("masked"),
    )


def top_predictions(forecasts: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return each valid forecast's predicted type, confidence and top three types after masking."""
    masked = col("masked")
    ranked = add_mask(filter_usable_forecasts(forecasts), pitches).withColumn(
        "top", probabilities.top_classes(masked)
    )
    rank_columns = ("first_type", "second_type", "third_type")
    return ranked.select(
        "forecast_id",
        class_name(probabilities.best_class(masked)).alias("best_type"),
        coalesce(
            try_divide(array_max(masked), probabilities.sum_probabilities(masked)),
            lit(0.0),
        ).alias("confidence"),
        *(
            class_name(col("top")[index]).alias(name)
            for index, name in enumerate(rank_columns)
        ),
    )


def _materialize_outcomes(pitches: DataFrame, scratch: str | None) -> DataFrame:
    return materialize(
        pitches.select(*PITCH_KEY, "game_date", "pitcher", "pitch_type"), scratch
    )


def _add_outcome(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    joined = join_dimension(
        filter_usable_forecasts(forecasts), outcomes.drop("pitcher"), PITCH_KEY, "inner"
    )
    return joined.withColumn("truth", class_code(col("pitch_type")))


def score_forecasts(
    forecasts: DataFrame, pitches: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Join valid forecasts to known pitches and mask them, adding the actual ``pitch_type`` and its code ``truth``."""
    outcomes = _materialize_outcomes(pitches, scratch)
    return add_mask(_add_outcome(forecasts, outcomes), outcomes)


def add_hits(scored: DataFrame) -> DataFrame:
    """Add ``top1_hit`` and ``top3_hit`` flags based on the rank of ``truth`` in the masked probabilities."""
    return scored.withColumns(
        probabilities.top_k_hit_flags(col("masked"), col("truth"))
    )


def accuracy(scored: DataFrame) -> DataFrame:
    """Return one row with the forecast count and top-1/top-3 hits and percentages, and log the percentages."""
    hit_counts = (
        count_if(f"{top_k}_hit").alias(f"{top_k}_hits") for top_k in ("top1", "top3")
    )
    summary = materialize(
        add_hits(scored).agg(
            count("*").alias("n_forecasts"), *hit_counts, *hit_percentages()
        )
    )
    log.info("%s", describe_accuracy(*summary.select("top1_pct", "top3_pct").first()))
    return summary


def sampled_accuracy(
    forecasts: DataFrame,
    pitches: DataFrame,
    n: int = rules.EVALUATION_ROWS,
    seed: int = rules.SEED,
) -> DataFrame:
    """Compute top-1 and top-3 accuracy on a reproducible uniform sample of ``n`` scorable forecasts.

    The IDs are sampled first, so only the sample's probabilities are shuffled, masked and ranked.
    """
    with temporary_folder(forecasts.sparkSession, "sample") as scratch:
        outcomes = _materialize_outcomes(pitches, scratch)
        scorable = materialize(
            _add_outcome(forecasts, outcomes).select("forecast_id", "truth"), scratch
        )
        # Safe to broadcast: the sample has at most ``n`` rows.
        sample = broadcast(sample_exact(scorable, ["forecast_id"], n, seed))
        scored = add_mask(
            filter_usable_forecasts(forecasts.join(sample, "forecast_id")), outcomes
        )
        return materialize(
            add_hits(scored).agg(count("*").alias("n_sampled"), *hit_percentages())
        )


def prior_repertoire_accuracy(
    forecasts: DataFrame, pitches: DataFrame, scratch: str | None = None
) -> DataFrame:
    """Compute accuracy per season, allowing only the types that the pitcher threw before the game date."""
    outcomes = _materialize_outcomes(pitches, scratch)
    first_seen = outcomes.groupBy("pitcher", "pitch_type").agg(
        F.min("game_date").alias("since")
    )
    first_seen = first_seen.withColumn("code", class_code(col("pitch_type"))).dropna(
        subset=["code"]
    )
    repertoires = materialize(
        first_seen.groupBy("pitcher").agg(
            collect_list(struct("code", "since")).alias("debuts")
        )
    )

    allowed = F.filter("debuts", lambda entry: entry["since"] < col("game_date"))[
        "code"
    ]
    scored = join_dimension(
        _add_outcome(forecasts, outcomes), repertoires, ["pitcher"]
    ).withColumn("allowed", allowed)
    scored = scored.withColumn(
        "masked", probabilities.mask_classes(col("probabilities"), col("allowed"))
    )
    is_truth_masked = col("truth").isNotNull() & ~holds(
        array_contains("allowed", col("truth"))
    )
    return (
        add_hits(scored)
        .groupBy(pitch.season().alias("season"))
        .agg(
            count("*").alias("n_forecasts"),
            count_if(is_truth_masked).alias("n_truth_masked"),
            *hit_percentages(),
        )
    )


def mask_gain_by_pitcher(scored: DataFrame) -> DataFrame:
    """Count top-1 hits before and after masking, and predictions changed by the mask, per non-null pitcher."""
    predictions = scored.dropna(subset=["pitcher"]).withColumns(
        {
            "raw_call": probabilities.best_class(col("probabilities")),
            "masked_call": probabilities.best_class(col("masked")),
        }
    )
    counts = predictions.groupBy("pitcher").agg(
        count("*").alias("n_forecasts"),
        count_if(col("raw_call") == col("truth")).alias("raw_hits"),
        count_if(col("masked_call") == col("truth")).alias("masked_hits"),
        count_if(col("raw_call") != col("masked_call")).alias("n_changed"),
    )
    return counts.withColumn(
        "masked_pct", 100 * col("masked_hits") / col("n_forecasts")
    )


def confusion(scored: DataFrame) -> DataFrame:
    """Build the confusion matrix of actual vs. predicted types. The diagonal shares are recall and precision."""
    predicted = class_name(probabilities.best_class(col("masked"))).alias("called_type")
    counts = scored.groupBy(col("pitch_type").alias("thrown_type"), predicted).agg(
        count("*").alias("n_forecasts")
    )
    return counts.withColumns(
        {
            f"share_of_{side}": share_of_group("n_forecasts", f"{side}_type")
            for side in ("thrown", "called")
        }
    )


def calibration(scored: DataFrame) -> DataFrame:
    """Compute the masked forecasts' mean confidence, hit rate and log loss per confidence band of width 0.1."""
    probs, truth = col("chances"), col("truth")
    metrics = scored.withColumn(
        "chances", probabilities.normalize_probabilities(col("masked"))
    ).select(
        array_max(probs).alias("confidence"),
        probabilities.is_best(probs, truth).alias("hit"),
        probabilities.log_loss(probs, truth).alias("loss"),
    )
    band = least(
        floor(N_BANDS * col("confidence") + _BAND_EPSILON), lit(N_BANDS - 1)
    ).cast("int")
    return metrics.groupBy(band.alias("band")).agg(
        count("*").alias("n_forecasts"),
        avg("confidence").alias("mean_confidence"),
        share_where(col("hit")).alias("hit_rate"),
        avg("loss").alias("log_loss"),
    )
