"""Column selection, schema validation and schema alignment."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nanvl


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def missing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the ``columns`` missing from ``df``, in the given order."""
    available = set(df.columns)
    return [name for name in columns if name not in available]


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the given order."""
    available = set(df.columns)
    return df.select(*(name for name in dict.fromkeys(columns) if name in available))


def select_required(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select ``columns``, or raise ``SchemaError`` listing all that are missing."""
    columns = list(dict.fromkeys(columns))
    if missing := missing_columns(df, columns):
        raise SchemaError(f"Missing columns: {', '.join(missing)}")
    return df.select(*columns)


def check_types(df: DataFrame, schema: Mapping[str, str]) -> None:
    """Raise ``SchemaError`` unless ``df`` has every column in ``schema`` with the expected type."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in schema.items()
        if actual_types.get(name) != data_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``schema`` by name. Missing columns and NaN values become null."""
    missing = missing_columns(df, schema)
    source_exprs = {name: "NULL" if name in missing else f"`{name}`" for name in schema}
    return replace_nan_with_null(
        df.selectExpr(
            *(
                f"CAST({source_exprs[name]} AS {schema[name]}) AS `{name}`"
                for name in schema
            )
        )
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns so that missing values have a single representation."""
    return df.withColumns(
        {
            name: nanvl(name, lit(None))
            for name, data_type in df.dtypes
            if data_type == "double"
        }
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
