"""Column expressions for arrays of class probabilities. Class codes are 0-based array indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_position,
    count,
    count_if,
    forall,
    get,
    greatest,
    lit,
    log,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from moundline.functions.common import holds

PROBABILITY_FLOOR = 1e-15


def is_valid_probability_array(probs: Column, n_classes: int) -> Column:
    """Check whether the array contains exactly ``n_classes`` values, all finite and non-negative."""
    return holds(
        (size(probs) == n_classes)
        & forall(probs, lambda p: (p >= 0) & (p < float("inf")))
    )


def mask_classes(probs: Column, allowed_codes: Column) -> Column:
    """Zero out classes that are not in ``allowed_codes``, or all classes if ``allowed_codes`` is null."""
    return transform(
        probs,
        lambda p, code: when(array_contains(allowed_codes, code), p).otherwise(0.0),
    )


def sum_probabilities(probs: Column) -> Column:
    """Return the sum of the array."""
    return aggregate(probs, lit(0.0), lambda acc, p: acc + p)


def normalize_probabilities(probs: Column) -> Column:
    """Scale the array to sum to 1. An all-zero array is returned unchanged."""
    return aggregate(
        probs,
        lit(0.0),
        lambda acc, p: acc + p,
        lambda total: when(total > 0, transform(probs, lambda p: p / total)).otherwise(
            probs
        ),
    )


def best_class(probs: Column) -> Column:
    """Return the code of the most probable class (argmax), breaking ties by lowest code."""
    return (array_position(probs, array_max(probs)) - 1).cast("int")


def top_classes(probs: Column, k: int = 3) -> Column:
    """Return the top ``k`` class codes by descending probability, breaking ties by highest code."""
    ranked = sort_array(
        transform(probs, lambda p, code: struct(p.alias("p"), code.alias("code"))),
        asc=False,
    )
    return F.slice(ranked, 1, k)["code"]


def is_best(probs: Column, label: Column) -> Column:
    """Check whether ``label`` is the most probable class. A null label counts as a miss."""
    return holds(best_class(probs) == label)


def is_in_top_k(probs: Column, label: Column, k: int = 3) -> Column:
    """Check whether ``label`` is in the top ``k`` classes, without sorting. A null label counts as a miss."""
    label_prob = get(probs, label)
    higher_ranked = F.filter(
        probs,
        lambda p, code: when(code > label, p >= label_prob).otherwise(p > label_prob),
    )
    return label_prob.isNotNull() & (size(higher_ranked) < k)


def log_loss(probs: Column, label: Column) -> Column:
    """Return the negative log probability of ``label``. Zero probabilities and null labels use ``PROBABILITY_FLOOR``."""
    return -log(greatest(get(probs, label), lit(PROBABILITY_FLOOR)))


def top_k_hit_flags(probs: Column, label: Column) -> dict[str, Column]:
    """Return the ``top1_hit`` and ``top3_hit`` flags for the true class ``label``."""
    return {"top1_hit": is_best(probs, label), "top3_hit": is_in_top_k(probs, label)}


def hit_percentages() -> list[Column]:
    """Aggregate the ``top_k_hit_flags`` columns into ``top1_pct`` and ``top3_pct``; null if there are no rows."""
    return [
        try_divide(100 * count_if(f"{prefix}_hit"), count("*")).alias(f"{prefix}_pct")
        for prefix in ("top1", "top3")
    ]


def describe_accuracy(top1_pct: float | None, top3_pct: float | None) -> str:
    """Format top-1 and top-3 accuracy as a sentence, to two decimal places."""
    if top1_pct is None:
        return "Nothing was scored"
    return f"Within each pitcher's repertoire, top-1 accuracy is {top1_pct:.2f}% and top-3 accuracy {top3_pct:.2f}%"
