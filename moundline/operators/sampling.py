"""Deterministic hash-based sampling.

Each row's random value is a hash of its key, so results do not depend on input order, partitioning
or task retries. The hash is salted by purpose so that different uses are independent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def uniform_hash(key: Sequence[str | Column], seed: int, salt: str) -> Column:
    """Hash the key to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(f"{salt}:{seed}"), *key), 11) / float(
        1 << 53
    )


def is_held_out(key: Sequence[str], fraction: float, seed: int) -> Column:
    """Flag a random ``fraction`` of keys using unstratified Bernoulli sampling."""
    return uniform_hash(key, seed, "split") < fraction


def sample_exact(df: DataFrame, key: Sequence[str], n: int, seed: int) -> DataFrame:
    """Uniformly sample exactly ``n`` rows from a table with unique keys, or return all rows if it has at most ``n``.

    The sample is the ``n`` rows with the lowest hashes. Hashes too high to qualify are filtered out
    at the scan, so the final sort handles about ``2 n`` rows rather than ``n`` per partition.
    """
    row_count = df.count()
    if row_count <= n:
        return df
    row_hash = uniform_hash(key, seed, "sample")
    # With this margin, the probability of fewer than n candidates is below 1e-40 for every n.
    return (
        df.filter(row_hash < (2 * n + 200) / row_count).orderBy(row_hash, *key).limit(n)
    )
