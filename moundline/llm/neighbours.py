"""k-nearest-neighbour search using a block matrix join on int8-quantized vectors.

Each vector is quantized to int8 codes and a scale, and the norm of its quantization error is stored.
One matrix product per tile gives the distances between the quantized vectors. By the triangle
inequality, the true distance differs from this estimate by at most the sum of the two errors. Only
pairs whose lower bound is within the query's k-th upper bound are recomputed in double precision
and pushed to the query's top-k heap, so pruning saves work without reducing recall.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, exists

from moundline.llm.tiles import BLOCK_VALUES, Hits, is_finite, search_tiles

_MAX_CODE = 127
# Dot products over this many codes stay below 2**24, so float32 matrix multiplication is exact.
_EXACT_DIMENSIONS = 1024
# Tolerance for floating-point cancellation in |a|^2 + |b|^2 - 2ab, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-7
_PRODUCT_QUERIES, _PRODUCT_VECTORS = 128, 8192


class _QuantizedVectors(NamedTuple):
    """Vectors and their quantized form ``codes * scales``, whose squared norms are in ``squares``."""

    ids: np.ndarray
    exact: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    squares: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find the ``k`` nearest vectors for each query, excluding vectors with the query's own id.

    Both inputs need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (1-based), ``vec_id``
    and the Euclidean distance as ``score``, breaking ties by lowest id. Rows are dropped if the id or
    the vector is null, or if the vector is all zeros or has a null or non-finite component. Shorter
    vectors are zero-padded, duplicate rows are kept, and the result is empty if either input is empty.
    Other columns are ignored.
    """
    embedding = col("embedding")
    is_valid = is_finite(embedding) & exists(embedding, lambda value: value != 0)
    queries, vectors = (
        df.filter(is_valid).select("vec_id", embedding.alias("values"))
        for df in (queries, vectors)
    )
    search_fn = partial(_search_tile, k=k)
    return search_tiles(
        queries,
        vectors,
        search_fn,
        k=k,
        score_type="double",
        best_first=asc("score"),
        block_values=block_values,
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[Hits]:
    n_dims = max(
        pc.max(pc.list_value_length(table["values"])).as_py()
        for table in (queries, vectors)
    )
    blocks = [
        _quantize_vectors(batch, n_dims)
        for batch in vectors.to_batches(_PRODUCT_VECTORS)
    ]
    for batch in queries.to_batches(_PRODUCT_QUERIES):
        query_block = _quantize_vectors(batch, n_dims)
        # Negate entries to get a max-heap, with the farthest neighbour at the root.
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_block.ids]
        for block in blocks:
            for heap, query, mask in zip(
                heaps, query_block.exact, _compute_candidate_mask(query_block, block, k)
            ):
                _update_top_k_heap(
                    heap,
                    block.ids[mask],
                    _compute_distances(block.exact[mask], query),
                    k,
                )
        for query_id, heap in zip(query_block.ids.tolist(), heaps):
            ids = np.array([-neg_id for _, neg_id in heap], np.int64)
            yield Hits(
                query_id, ids, np.array([-neg_distance for neg_distance, _ in heap])
            )


def _quantize_vectors(batch: pa.RecordBatch, n_dims: int) -> _QuantizedVectors:
    exact = np.zeros((len(batch), n_dims))
    exact[np.arange(n_dims) < batch["values"].value_lengths().to_numpy()[:, None]] = (
        batch["values"].flatten()
    )
    scales = np.abs(exact).max(axis=1) / _MAX_CODE
    codes = np.rint(exact / scales[:, None]).astype(np.int8)
    dequantized = codes * scales[:, None]
    sq_norms = np.square(dequantized).sum(axis=1)
    errors = np.linalg.norm(
        exact - dequantized, axis=1
    ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms)
    return _QuantizedVectors(
        batch["vec_id"].to_numpy(), exact, codes, scales, sq_norms, errors
    )


def _compute_candidate_mask(
    queries: _QuantizedVectors, block: _QuantizedVectors, k: int
) -> np.ndarray:
    """Return a query-by-vector mask of pairs that could be in the block's top ``k``, given the distance bounds."""
    products = np.zeros((len(queries.ids), len(block.ids)))
    for start in range(0, block.codes.shape[1], _EXACT_DIMENSIONS):
        left, right = (
            side.codes[:, start : start + _EXACT_DIMENSIONS].astype(np.float32)
            for side in (queries, block)
        )
        products += left @ right.T
    sq_distances = (
        queries.squares[:, None]
        + block.squares
        - 2 * np.outer(queries.scales, block.scales) * products
    )
    estimates = np.sqrt(np.maximum(sq_distances, 0))
    errors = queries.errors[:, None] + block.errors
    not_self = queries.ids[:, None] != block.ids
    kth = min(k, len(block.ids)) - 1
    kth_upper_bound = np.partition(
        np.where(not_self, estimates + errors, np.inf), kth, axis=1
    )[:, kth, None]
    return not_self & (estimates - errors <= kth_upper_bound)


def _compute_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, summing components in order so that equal vectors tie exactly across tiles."""
    return np.sqrt(np.square(vectors - query).cumsum(axis=1)[:, -1])


def _update_top_k_heap(
    heap: list[tuple[float, int]], ids: np.ndarray, distances: np.ndarray, k: int
) -> None:
    for idx in np.argsort(distances, kind="stable")[:k]:
        push = heapq.heappush if len(heap) < k else heapq.heappushpop
        push(heap, (-float(distances[idx]), -int(ids[idx])))
