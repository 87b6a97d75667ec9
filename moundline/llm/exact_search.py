"""Exact top-k search by integer inner product, using term-at-a-time scoring.

Each tile builds an inverted index over its block of sparse vectors. For every term in a query batch,
the weighted postings are scatter-added into dense score arrays. A partial sort then selects each
query's top k within the tile, and the results are merged across tiles. Nothing is pruned or approximated.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, struct, transform

from moundline.llm.batches import iter_key_runs
from moundline.llm.tiles import BLOCK_VALUES, Hits, is_finite, search_tiles

# Number of scores to accumulate in memory at once.
_ACCUMULATOR_CELLS = 1 << 19


def quantize(embeddings_df: DataFrame, scale: float) -> DataFrame:
    """Quantize each dense ``embedding`` into a sparse integer vector, mapping component x to floor(scale * x).

    Returns ``vec_id``, the non-zero ``terms`` (indices) and their ``values``. Vectors that are null
    or contain a null or non-finite component are dropped. Other columns are ignored.
    """
    quantized = transform(
        "embedding",
        lambda x, term: struct(
            term.alias("terms"), floor(x.cast("double") * scale).alias("values")
        ),
    )
    entries = F.filter(quantized, lambda entry: entry["values"] != 0).alias("entries")
    valid_df = embeddings_df.filter(is_finite(col("embedding")))
    return valid_df.select("vec_id", entries).select(
        "vec_id", "entries.terms", "entries.values"
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, excluding vectors with the same id as the query.

    Both inputs have ``vec_id``, distinct integer ``terms`` and their integer ``values``. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, breaking ties by lowest id. Vectors with
    no terms in common score 0. Rows with a null in any of these input columns are dropped, duplicate
    rows are scored separately, and the result is empty if either input is empty. Raises an error if
    scores could overflow 64 bits.
    """
    queries, vectors = (
        df.select("vec_id", "terms", "values").dropna() for df in (queries, vectors)
    )
    search_fn = partial(_search_tile, k=k)
    return search_tiles(
        queries,
        vectors,
        search_fn,
        k=k,
        score_type="bigint",
        best_first=desc("score"),
        block_values=block_values,
    )


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[Hits]:
    vec_ids = vectors["vec_id"].to_numpy()
    score_type = _choose_score_type(queries, vectors)
    postings = _build_inverted_index(vectors, score_type)
    for batch in queries.to_batches(max(1, _ACCUMULATOR_CELLS // len(vectors))):
        scores = np.zeros((len(vectors), len(batch)), score_type)
        for term, (query_indices, query_weights) in _build_inverted_index(
            batch, score_type
        ).items():
            if term in postings:
                _accumulate_term_scores(
                    scores, *postings[term], query_indices, query_weights
                )
        for query_id, query_scores in zip(batch["vec_id"].to_pylist(), scores.T.copy()):
            is_candidate = vec_ids != query_id
            yield _select_top_k(
                query_id, vec_ids[is_candidate], query_scores[is_candidate], k
            )


def _flatten_sparse_vectors(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term and value of every entry as parallel arrays (COO format)."""
    row_indices = pc.list_parent_indices(rows["terms"]).to_numpy()
    return (
        row_indices,
        pc.list_flatten(rows["terms"]).to_numpy(),
        pc.list_flatten(rows["values"]).to_numpy(),
    )


def _build_inverted_index(
    rows: pa.Table | pa.RecordBatch, score_type: type
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its postings: the indices of the rows that contain it, and their weights."""
    row_indices, terms, values = _flatten_sparse_vectors(rows)
    order = np.argsort(terms, kind="stable")
    row_indices, terms, values = (
        row_indices[order],
        terms[order],
        values[order].astype(score_type),
    )
    return {
        int(terms[start]): (row_indices[start:end], values[start:end])
        for start, end in iter_key_runs(terms)
    }


def _choose_score_type(*tables: pa.Table) -> type:
    """Choose the narrowest integer type that fits every partial sum, as bounded by the product of the largest norms."""
    bound = 1.0
    for row_indices, _, values in map(_flatten_sparse_vectors, tables):
        bound *= np.sqrt(
            np.bincount(row_indices, np.square(values, dtype=float)).max(initial=1.0)
        )
    if bound >= 2.0**63:
        raise OverflowError(
            "Inner products of these vectors may not fit 64 bits; use a lower scale"
        )
    return np.int32 if bound < 2.0**30 else np.int64


def _accumulate_term_scores(
    scores: np.ndarray,
    vec_indices: np.ndarray,
    vec_weights: np.ndarray,
    query_indices: np.ndarray,
    query_weights: np.ndarray,
) -> None:
    """Add one term's products to ``scores`` in place. Dense row updates are faster when many queries have the term."""
    if 8 * len(query_indices) < scores.shape[1]:
        scores[np.ix_(vec_indices, query_indices)] += np.outer(
            vec_weights, query_weights
        )
    else:
        dense_query_weights = np.zeros(scores.shape[1], scores.dtype)
        dense_query_weights[query_indices] = query_weights
        scores[vec_indices] += np.outer(vec_weights, dense_query_weights)


def _select_top_k(
    query_id: int, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> Hits:
    """Select the ``k`` highest scores. ``vec_ids`` is sorted ascending, so ties at the cutoff go to the lowest ids."""
    if len(scores) <= k:
        return Hits(query_id, vec_ids, scores)
    cutoff = np.partition(scores, -k)[-k]
    top_indices = np.concatenate(
        [np.flatnonzero(scores > cutoff), np.flatnonzero(scores == cutoff)]
    )[:k]
    return Hits(query_id, vec_ids[top_indices], scores[top_indices])
