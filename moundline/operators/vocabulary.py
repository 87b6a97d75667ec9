"""Ordinal encoding: a category's code is its 0-based index among its column's sorted distinct values.

Integers sort numerically and strings by code point. The vocabulary stays a DataFrame throughout,
since player ID columns have unbounded cardinality.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct

from moundline.operators.lookup import join_dimension
from moundline.operators.ordered import OrderedGroups
from moundline.sources.scratch import materialize

UNKNOWN_CODE = -1


def count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and non-null ``category``, for all columns in one pass.

    ``category`` is the value as a string. ``number`` is the value for numeric columns and null otherwise.
    """
    dtypes = dict(df.dtypes)

    def build_entry(name: str) -> Column:
        numeric_value = lit(None) if dtypes[name] == "string" else col(name)
        return struct(
            lit(name).alias("column_name"),
            col(name).cast("string").alias("category"),
            numeric_value.cast("bigint").alias("number"),
        )

    unpivoted_df = df.select(inline(array(*map(build_entry, columns)))).filter(
        col("category").isNotNull()
    )
    return unpivoted_df.groupBy("column_name", "category", "number").agg(
        count("*").alias("n_rows")
    )


def build_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and distinct non-null value: ``column_name``, ``category``, ``code``, ``n_rows``."""
    counts_df = materialize(count_categories(df, columns))
    ranked_df = (
        OrderedGroups.of(counts_df, ["column_name"], ["number", "category"])
        .numbered("place")
        .rows
    )
    return ranked_df.select(
        "column_name",
        "category",
        (col("place") - 1).cast("int").alias("code"),
        "n_rows",
    )


def encode(
    df: DataFrame, vocabulary: DataFrame, output_columns: Mapping[str, str]
) -> DataFrame:
    """Encode each input column into the column ``output_columns`` maps it to. Null and unseen values become -1."""
    for input_col, output_col in output_columns.items():
        entries_df = vocabulary.filter(col("column_name") == input_col)
        codes_df = entries_df.select(
            col("category").alias("_category"), col("code").alias("_code")
        )
        joined_df = join_dimension(
            df.withColumn("_category", col(input_col).cast("string")),
            codes_df,
            ["_category"],
        )
        df = joined_df.withColumn(
            output_col, coalesce("_code", lit(UNKNOWN_CODE))
        ).drop("_category", "_code")
    return df
