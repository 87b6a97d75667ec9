"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "pitch_feed",
    "pitch_updates",
    "pitch_forecasts",
    "chunk_lines",
    "season_lines",
    "landed_files",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left, right = left.flatten(), right.flatten()
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                rtol=1e-10,
                atol=1e-12,
                err_msg=name,
            )
        elif not left.equals(right):
            differences = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not differences
            ), f"{name} differs in {len(differences)} rows, such as {differences[:3]}"


def true_class_probabilities(
    predictions: pd.DataFrame, label_col: str, classes: list
) -> np.ndarray:
    """Return each row's true-class probability, asserting that ``probabilities`` is a valid distribution."""
    probabilities = np.stack(predictions["probabilities"])
    assert probabilities.shape[1] == len(classes) and probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    return probabilities[
        np.arange(len(predictions)), predictions[label_col].map(classes.index)
    ]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, f"{f.type.value_type}[]" if pa.types.is_list(f.type) else str(f.type))
        for f in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])
