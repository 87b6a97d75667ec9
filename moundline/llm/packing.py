"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

A sequence has three capacities: tokens, documents and attention cost (the sum of its pieces' squared
lengths). Pieces are hash-partitioned into pools of a few thousand sequences each, so every pool
reflects the corpus's length distribution regardless of input order or skew. Within a pool, pieces are
assigned longest first to the best-fitting open sequence that satisfies all three capacities.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from moundline.llm.batches import select_texts
from moundline.llm.token_pieces import tokenize_into_pieces

# Target pool size; a task holds one pool in memory. A pool's last, partial sequence wastes less than one sequence.
_POOL_TEXT_BYTES = 24 << 20
_POOL_DOCUMENTS = 20_000

_LONGEST_FIRST = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("piece", "ascending"),
    ("ids", "ascending"),
]


@dataclass(frozen=True)
class PackingRules:
    """Sequence capacities and the heuristic for choosing among sequences that can fit a piece.

    ``norm`` minimizes the weighted norm of the residual capacities after placement.
    ``dot`` maximizes the weighted dot product of the residual capacities and the piece's demand.
    Both normalize by capacity. ``weights`` apply to tokens, documents and attention, in that order.
    """

    max_tokens: int = 4096
    max_documents: int = 512
    max_attention: int = 4096**2
    selection: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.max_documents, self.max_attention) < 1:
            raise ValueError("Every capacity must be at least 1")
        if self.selection not in ("norm", "dot"):
            raise ValueError(f"Unknown selection: {self.selection}")

    @property
    def max_piece_length(self) -> int:
        """Maximum length of a piece that fits in an empty sequence."""
        return min(self.max_tokens, math.isqrt(self.max_attention))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    rules: PackingRules = PackingRules(),
    n_pools: int | None = None,
) -> DataFrame:
    """Tokenize and pack documents, adding ``sequence_id`` and ``offset`` to the rows of ``tokenize_into_pieces``.

    Every token is placed exactly once; see ``tokenize_into_pieces`` for edge-case rows. Ties are broken
    by lowest ``doc_id`` and earliest sequence, so the result does not depend on partitioning.
    Empty input returns no rows. By default, ``n_pools`` is derived from the corpus size.
    """
    n_pools = n_pools or _count_pools(docs)
    pieces = tokenize_into_pieces(docs, tokenizer_path, rules.max_piece_length, end_id)

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pool = pa.Table.from_batches(batches).drop_columns("pool")
        order = pc.sort_indices(pool, _LONGEST_FIRST).to_numpy()
        sequence_ids, offsets = (
            arr[np.argsort(order)]
            for arr in best_fit(pool["length"].to_numpy()[order], rules)
        )
        packed = pool.append_column(
            "sequence_id", [sequence_ids * n_pools + key[0].as_py()]
        )
        yield from packed.append_column("offset", [offsets]).to_batches()

    pools = pieces.withColumn(
        "pool", pmod(xxhash64("doc_id", "piece"), lit(n_pools))
    ).groupBy("pool")
    return pools.applyInArrow(
        pack_pool, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def best_fit(lengths: np.ndarray, rules: PackingRules) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order, returning each piece's 0-based sequence id and offset within that sequence."""
    capacity = np.array(
        [[rules.max_tokens], [rules.max_documents], [rules.max_attention]]
    )
    scale = np.array(rules.weights) / np.square(capacity.ravel(), dtype=float)
    residual = np.repeat(capacity, len(lengths), axis=1)
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    n_open = 0
    for idx, length in enumerate(lengths.tolist()):
        demand = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
        if not len(candidates):
            sequence_id, n_open = n_open, n_open + 1
        elif rules.selection == "norm":
            sequence_id = candidates[
                np.argmin(
                    scale @ np.square(residual[:, candidates] - demand, dtype=float)
                )
            ]
        else:
            sequence_id = candidates[
                np.argmax((scale * demand.ravel()) @ residual[:, candidates])
            ]
        sequence_ids[idx], offsets[idx] = (
            sequence_id,
            rules.max_tokens - residual[0, sequence_id],
        )
        residual[:, sequence_id] -= demand.ravel()
    return sequence_ids, offsets


def _count_pools(docs: DataFrame) -> int:
    n_docs, n_bytes = (
        select_texts(docs).agg(count("*"), F.sum(octet_length("text"))).first()
    )
    return max(
        1,
        math.ceil(n_docs / _POOL_DOCUMENTS),
        math.ceil((n_bytes or 0) / _POOL_TEXT_BYTES),
    )
