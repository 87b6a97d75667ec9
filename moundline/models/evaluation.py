"""Model evaluation and feature importance."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_size,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    lag,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from moundline import rules
from moundline.functions import probabilities
from moundline.functions.common import translate
from moundline.models.classifier import PitchClassifier
from moundline.models.encoding import encode_category, collect_categories
from moundline.models.training_set import add_train_test_split
from moundline.operators.lookup import join_dimension
from moundline.operators.sampling import uniform_hash, sample_exact
from moundline.schema import PITCH_KEY
from moundline.session import get_shuffle_partitions
from moundline.sources.scratch import materialize


def build_allowed_classes(
    pitches: DataFrame, label: str, classes: Sequence
) -> DataFrame:
    """Materialize the repertoire of each ``pitcher`` as ``allowed``, an array of indices into ``classes``."""
    pitcher_classes = pitches.select("pitcher", label).distinct()
    codes = sort_array(collect_list(encode_category(label, classes)))
    return materialize(pitcher_classes.groupBy("pitcher").agg(codes.alias("allowed")))


def score_sample(
    model: PitchClassifier,
    master: DataFrame,
    n: int = rules.EVALUATION_ROWS,
    seed: int = rules.SEED,
) -> DataFrame:
    """Compute masked ``probabilities``, ``top1_hit`` and ``top3_hit`` for a uniform sample of ``master``.

    Classes and repertoires come from the full table, which should be materialized. Classes unknown
    to the model get probability 0.
    """
    classes = list(collect_categories(master, [model.label])[model.label])
    model_codes = [
        model.classes.index(value) if value in model.classes else -1
        for value in classes
    ]
    aligned_probs = transform(
        lit(model_codes), lambda code: coalesce(get("probabilities", code), lit(0.0))
    )

    # The sample has a single partition, so repartition it to score in parallel.
    sample = sample_exact(master, PITCH_KEY, n, seed).repartition(
        master.sparkSession.sparkContext.defaultParallelism
    )
    scored = join_dimension(
        model.predict(sample),
        build_allowed_classes(master, model.label, classes),
        ["pitcher"],
    )
    masked = scored.withColumn(
        "probabilities",
        probabilities.normalize_probabilities(
            probabilities.mask_classes(aligned_probs, col("allowed"))
        ),
    )
    true_class = encode_category(model.label, classes).alias("truth")
    labelled = masked.select(
        *PITCH_KEY, "pitcher", model.label, "probabilities", true_class
    )
    return labelled.withColumns(
        probabilities.top_k_hit_flags(col("probabilities"), col("truth"))
    ).drop("truth")


def predict_within_repertoire(
    model: PitchClassifier, features: DataFrame, repertoires: DataFrame
) -> DataFrame:
    """Add ``n_allowed``, the most probable allowed class (``call``) and its ``confidence``.

    ``call`` and ``confidence`` are null if no allowed class has a positive probability.
    """
    scored = join_dimension(model.predict(features), repertoires, ["pitcher"])
    scored = scored.withColumn(
        "masked", probabilities.mask_classes(col("probabilities"), col("allowed"))
    )
    masked = col("masked")
    top_class = get(lit(model.classes), probabilities.best_class(masked)).cast(
        scored.schema["prediction"].dataType
    )
    return scored.select(
        *features.columns,
        coalesce(array_size("allowed"), lit(0)).alias("n_allowed"),
        when(array_max(masked) > 0, top_class).alias("call"),
        try_divide(array_max(masked), probabilities.sum_probabilities(masked)).alias(
            "confidence"
        ),
    )


def compute_permutation_importance(
    model: PitchClassifier, master: DataFrame
) -> DataFrame:
    """Rank features by ``loss_increase``, the increase in test loss when the feature is permuted.

    ``split_share`` is the feature's share of total split gain, a training-time importance for comparison.
    """
    features = list(model.encoder.features)
    test_df = add_train_test_split(master).filter("is_test")

    # Bucket and order pitches randomly to pair each with a donor row, then substitute one feature at a time.
    n_buckets = 4 * get_shuffle_partitions(master.sparkSession)
    row_hash = uniform_hash(PITCH_KEY, model.settings.seed, "shuffle")
    window = Window.partitionBy(floor(row_hash * n_buckets)).orderBy(row_hash)
    values = struct(*features)
    paired = test_df.withColumn(
        "stranger",
        coalesce(lag(values).over(window), lead(values).over(window), values),
    )

    # Substituting an equal value is a no-op, so score the original row (feature "") once for all unchanged features.
    unchanged = (
        when(col(name).eqNullSafe(col("stranger")[name]), name) for name in features
    )
    paired = paired.withColumn("unchanged", array_compact(array(*unchanged)))
    variants = paired.withColumn(
        "feature", explode(array_except(lit(["", *features]), "unchanged"))
    ).withColumns(
        {
            name: when(col("feature") == name, col("stranger")[name]).otherwise(
                col(name)
            )
            for name in features
        }
    )
    loss = probabilities.log_loss(
        col("probabilities"), encode_category(model.label, model.classes)
    )
    covered_features = when(
        col("feature") == "", array_append("unchanged", "")
    ).otherwise(array("feature"))
    scored = model.predict(variants).select(
        loss.alias("loss"), covered_features.alias("stands_for")
    )
    by_feature = scored.select("loss", explode("stands_for").alias("feature")).groupBy(
        "feature"
    )
    losses = materialize(by_feature.agg(avg("loss").alias("shuffled_loss")))

    loss_increase = (
        col("shuffled_loss")
        - losses.filter(col("feature") == "").select("shuffled_loss").scalar()
    )
    importances = losses.filter(col("feature") != "").withColumn(
        "loss_increase", loss_increase
    )
    return importances.select(
        "feature",
        row_number()
        .over(Window.orderBy(desc("loss_increase"), "feature"))
        .alias("place"),
        "loss_increase",
        "shuffled_loss",
        coalesce(
            translate(col("feature"), _compute_split_gain_shares(model)), lit(0.0)
        ).alias("split_share"),
    )


def _compute_split_gain_shares(model: PitchClassifier) -> dict[str, float]:
    gains: Counter = Counter()
    for tree in model.ensemble.trees:
        for name, gain in zip(
            tree.split_features.tolist(), tree.gain[~tree.is_leaf].tolist()
        ):
            gains[name] += gain
    return {name: gain / gains.total() for name, gain in gains.items() if gain}
