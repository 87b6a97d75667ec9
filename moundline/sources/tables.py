"""Read and write whole Parquet tables. Each input table is stored as ``<name>.parquet`` in the data directory."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moundline.operators.columns import select_required, replace_nan_with_null
from moundline.schema import (
    DELIVERY_TYPES,
    REQUIRED_COLUMNS,
    FORECAST_TYPES,
    LINE_TYPES,
    to_ddl,
)

FEED = "pitch_feed"
UPDATES = "pitch_updates"
FORECASTS = "pitch_forecasts"
CHUNK_LINES = "chunk_lines"
SEASON_LINES = "season_lines"
LANDED_FILES = "landed_files"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def validate_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the input, or raise ``SchemaError`` if ``src_order`` or a date, key or label column is missing."""
    select_required(deliveries_df, REQUIRED_COLUMNS)
    return deliveries_df


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read deliveries with the declared schema, resolving columns by name and replacing NaN with null.

    Raises ``SchemaError`` if a required column is missing. Missing optional columns are read as null.
    """
    validate_deliveries(spark.read.parquet(path))
    return replace_nan_with_null(
        spark.read.schema(to_ddl(DELIVERY_TYPES)).parquet(path)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries from the main feed."""
    return read_deliveries(spark, table_path(data_dir, FEED))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries from the updates table, downloaded after the main feed."""
    return read_deliveries(spark, table_path(data_dir, UPDATES))


def read_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts logged by an external pitch-type model."""
    return spark.read.schema(to_ddl(FORECAST_TYPES)).parquet(
        table_path(data_dir, FORECASTS)
    )


def read_line_archive(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a directory tree of text files archived as one row per line."""
    return spark.read.schema(to_ddl(LINE_TYPES)).parquet(table_path(data_dir, name))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire Parquet table at ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of tuples, such as model losses."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
