"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from moundline.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "a",
    "É ß 梦 🙂\0 İ",
    "x" * 3000,
    "the same text",
    "the same text",
]

# Column names the operators use internally, added to inputs to test for name collisions.
_CONFLICTING_COLUMNS = (
    "id ids key row score piece start length offset pool block word kind spans matches findings owner "
    "fraction slice stratum position total component component_id kept count label terms listed_id"
).split()


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create one row per text, with conflicting columns added. IDs start at 0 unless ``ids`` is given."""
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    return with_conflicting_columns(docs.withColumn("source", lit("web")))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_CONFLICTING_COLUMNS, lit("extra")))


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def run_sql(data_dir: str, table: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return pa.table(connection.sql(sql))
