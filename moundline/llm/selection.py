"""Filter documents by id, broadcasting small id sets to avoid shuffling the document text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

# About 50 MB as a hash table. Larger id sets fall back to a shuffle join.
_MAX_BROADCAST_IDS = 1_000_000


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in the materialized DataFrame ``ids``, using a null-safe join."""
    return _join_on_ids(docs, ids, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in the materialized DataFrame ``ids``, using a null-safe join."""
    return _join_on_ids(docs, ids, "left_anti")


def _join_on_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = ids.select(col("doc_id").alias("listed_id"))
    if join_keys.count() <= _MAX_BROADCAST_IDS:
        join_keys = broadcast(join_keys)
    return docs.join(join_keys, col("doc_id").eqNullSafe(join_keys["listed_id"]), how)
