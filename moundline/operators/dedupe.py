"""Deduplicate by keeping the first or last N rows per key.

Spark applies a ``row_number`` limit within each input partition before the shuffle
(``WindowGroupLimit``), so a key with millions of rows shuffles only a few per task. Unlike an
aggregate over a struct, this also allows column pruning at the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. ``order_by`` should be unique within each key."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def keep_last(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the last ``n`` rows per key. ``order_by`` should be unique within each key."""
    return keep_first(df, key, [desc(name) for name in order_by], n)
