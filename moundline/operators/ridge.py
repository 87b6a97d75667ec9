"""Ridge regression of an outcome on two crossed factors, such as batter and pitcher."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from moundline.operators.columns import stack
from moundline.operators.lookup import join_dimension
from moundline.session import get_shuffle_partitions
from moundline.sources.scratch import RollingCheckpoint, materialize, temporary_folder

_TOLERANCE = 1e-11
_MAX_STEPS = 1000
_LEVEL_KEY = ["factor", "level"]
# Levels with more neighbours than this are salted across multiple tasks.
_PARTNERS_PER_SALT = 50_000


def fit_crossed_effects(
    df: DataFrame, factors: tuple[str, str], outcome: str, penalty: float
) -> DataFrame:
    """Return row count ``n``, ``raw_mean`` and ``adjusted_mean`` (global mean + effect) per ``factor`` and ``level``.

    The effects minimize the squared error of the global mean plus both effects, with L2 regularization of
    strength ``penalty``. Rows with a null factor are dropped. The conjugate gradient solver runs on DataFrames,
    so no node holds all effects. Level pairs are partitioned once, and each iteration shuffles only the effects.
    """
    agg_exprs = [count("*").alias("n"), F.sum(outcome).alias("total")]
    with temporary_folder(df.sparkSession, "pairs") as scratch, RollingCheckpoint(
        df.sparkSession, "ridge"
    ) as checkpoint:
        pairs = materialize(
            df.dropna(subset=list(factors)).groupBy(*factors).agg(*agg_exprs), scratch
        )
        n_salts = ceil(count("*") / _PARTNERS_PER_SALT).alias("n_salts")
        levels = pairs.unpivot(["n", "total"], list(factors), *_LEVEL_KEY).groupBy(
            *_LEVEL_KEY
        )
        levels = materialize(
            levels.agg(F.sum("n").alias("n"), F.sum("total").alias("total"), n_salts),
            scratch,
        )
        mean = levels.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0

        edges = _build_salted_edges(pairs, levels, factors).persist()
        try:
            effects = _solve_conjugate_gradient(
                edges, levels, mean, penalty, checkpoint
            )
        finally:
            edges.unpersist()
        means = {
            "raw_mean": col("total") / col("n"),
            "adjusted_mean": col("effect") + mean,
        }
        return materialize(effects.withColumns(means).select(*_LEVEL_KEY, "n", *means))


def _build_salted_edges(
    pairs: DataFrame, levels: DataFrame, factors: tuple[str, str]
) -> DataFrame:
    """Build edges in both directions for each level pair, partitioned and sorted by source level and ``salt``."""
    directions = (
        struct(
            lit(source).alias("factor"),
            col(source).alias("level"),
            struct(lit(target).alias("factor"), col(target).alias("level")).alias("to"),
        )
        for source, target in (factors, factors[::-1])
    )
    edges = join_dimension(
        pairs.select("n", inline(array(*directions))),
        levels.select(*_LEVEL_KEY, "n_salts"),
        _LEVEL_KEY,
    )
    salted = edges.select(
        *_LEVEL_KEY, pmod(xxhash64("to"), col("n_salts")).alias("salt"), "to", "n"
    )
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    return salted.repartition(n_partitions, *_LEVEL_KEY, "salt").sortWithinPartitions(
        *_LEVEL_KEY, "salt"
    )


def _solve_conjugate_gradient(
    edges: DataFrame,
    levels: DataFrame,
    mean: float,
    penalty: float,
    checkpoint: RollingCheckpoint,
) -> DataFrame:
    """Run Jacobi-preconditioned conjugate gradient in the Chronopoulos-Gear form, with one Spark job per iteration."""
    residual = col("residual")
    product = col("product")
    preconditioned = residual / (col("n") + penalty)
    vectors = {"residual": col("total") - mean * col("n")}
    vectors |= dict.fromkeys(["effect", "direction", "direction_product"], lit(0.0))
    state = levels.withColumns(vectors)

    prev_norm, step_size = float("inf"), 1.0
    for _ in range(_MAX_STEPS):
        # ``product`` is the system matrix times the preconditioned residual: the diagonal term plus one per neighbour.
        salt = explode(sequence(lit(0), col("n_salts") - 1)).alias("salt")
        neighbours = edges.join(
            state.select(*_LEVEL_KEY, salt, preconditioned.alias("guess")),
            [*_LEVEL_KEY, "salt"],
        )
        off_diagonal = neighbours.select(
            "to.*", (col("n") * col("guess")).alias("product")
        )
        agg_exprs = (
            F.sum(name).alias(name)
            for name in ("n", "total", "n_salts", *vectors, "product")
        )
        aggregated = (
            stack([state.withColumn("product", residual), off_diagonal])
            .groupBy(*_LEVEL_KEY)
            .agg(*agg_exprs)
        )
        observation = Observation()
        metrics = {
            "norm": F.sum(residual * preconditioned),
            "curvature": F.sum(product * preconditioned),
            "error": F.max(F.abs(preconditioned)),
        }
        state = checkpoint.advance(
            aggregated.observe(
                observation, *(value.alias(name) for name, value in metrics.items())
            )
        )
        norm, curvature, error = (observation.get[name] for name in metrics)
        if error is None or error < _TOLERANCE:
            return state

        beta = norm / prev_norm
        prev_norm = norm
        step_size = norm / (curvature - beta * norm / step_size)
        direction = preconditioned + beta * col("direction")
        direction_product = product + beta * col("direction_product")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "effect": col("effect") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
    raise ArithmeticError(f"The effects did not converge in {_MAX_STEPS} steps")
