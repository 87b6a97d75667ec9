"""Utilities for processing a task's Arrow batches in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moundline.session import limit_arrow_batch_size

_PORTION_BYTES = 2 << 20


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for processing in Python, replacing null text with an empty string."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        col("doc_id").cast("bigint"), coalesce("text", lit("")).alias("text")
    )


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_key_runs(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the ``(start, end)`` offsets of each run of equal keys."""
    boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return pairwise([0, *boundaries.tolist(), len(keys)] if len(keys) else [])


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _PORTION_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of up to roughly ``target_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        for start, end in iter_key_runs(offsets // target_bytes):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans two batches. The input must be sorted by ``key_col``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_run_start = int(np.argmax(keys == keys[-1]))
        if last_run_start or (pending and pending[-1][key_col][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)


def map_texts(
    docs_df: DataFrame, map_fn: Callable[[bytes], tuple], columns_ddl: str
) -> DataFrame:
    """Apply ``map_fn`` to each full text as UTF-8 bytes (empty if null), returning ``doc_id`` plus ``columns_ddl``."""
    ddl = f"doc_id bigint, {columns_ddl}"
    schema = arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches_by_bytes(batches):
            results = map(map_fn, chunk["text"].cast(pa.large_binary()).to_pylist())
            yield pa.record_batch(
                [chunk["doc_id"], *map(list, zip(*results))], schema=schema
            )

    return select_texts(docs_df).mapInArrow(map_batches, ddl)
