"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification on full shingle sets.

1. A single pass computes each document's shingle-set fingerprint, band keys and odd sketch. Documents with
   identical sets are collapsed to one representative, so large groups of exact duplicates add no further cost.
2. Representatives that share a band key are compared by sketch distance, which links them into
   candidate groups without reading any text.
3. Only the candidates' texts are fetched, and their links are verified on the full shingle sets.

No step materializes all pairs in a bucket or group, or caps its size; see ``find_components_within_groups``.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    first,
    lit,
    max_by,
    struct,
    when,
)

from moundline.llm.batches import map_texts, lengths_to_offsets, select_texts
from moundline.llm.components import find_components_within_groups
from moundline.llm.odd_sketch import (
    SimilaritySettings,
    minhash,
    odd_sketch,
    sketch_distances,
)
from moundline.llm.selection import filter_by_ids, exclude_by_ids
from moundline.operators.lookup import join_dimension
from moundline.sources.scratch import materialize, temporary_folder

CHUNK_DOCUMENTS = 2048
# When sizing chunks of text, this many shingles count as one document.
_SHINGLES_PER_DOCUMENT = 512

_SIGNATURE_SCHEMA = (
    "n_shingles bigint, fingerprint binary, bands array<bigint>, sketch binary"
)


def find_near_duplicates(
    docs_df: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    chunk_documents: int = CHUNK_DOCUMENTS,
) -> DataFrame:
    """Return a materialized DataFrame with each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the lowest id in a connected
    component of similar documents, and that document is kept. Rows with null text or no words are never
    linked. Rows with a null id are also never linked and get a null component. Rows with the same id are
    treated as one document. Empty input gives empty output, and other columns are ignored.
    A task holds two chunks of about ``chunk_documents`` at a time; the chunk size does not affect the result.
    """
    with temporary_folder(docs_df.sparkSession, "near-duplicates") as scratch_dir:
        signatures_df = materialize(
            map_texts(
                docs_df, partial(_compute_signature, similarity), _SIGNATURE_SCHEMA
            ),
            scratch_dir,
        )
        signatures_df = signatures_df.withColumn(
            "fingerprint", when(col("doc_id").isNotNull(), col("fingerprint"))
        )
        signature_aggs = (
            first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        )
        unique_sets_df = (
            signatures_df.dropna(subset=["fingerprint"])
            .groupBy("fingerprint")
            .agg(F.min("doc_id").alias("id"), *signature_aggs)
        )
        unique_sets_df = materialize(unique_sets_df, scratch_dir)

        buckets_df = unique_sets_df.select(
            explode("bands").alias("group"),
            "id",
            lit(1 / chunk_documents).alias("load"),
        )
        candidates_df = find_components_within_groups(
            buckets_df,
            unique_sets_df.select("id", "sketch"),
            partial(_make_sketch_matcher, similarity),
            scratch_dir,
        )

        members_df = candidates_df.selectExpr(
            "component AS group", "explode(array(id, component)) AS id"
        ).distinct()
        load = ceil(col("n_shingles") / _SHINGLES_PER_DOCUMENT) / chunk_documents
        members_df = materialize(
            members_df.join(unique_sets_df.select("id", load.alias("load")), "id"),
            scratch_dir,
        )
        texts_df = (
            filter_by_ids(
                select_texts(docs_df), members_df.select(col("id").alias("doc_id"))
            )
            .toDF("id", "text")
            .distinct()
        )
        components_df = find_components_within_groups(
            members_df, texts_df, partial(_make_exact_matcher, similarity), scratch_dir
        )

        roots_df = unique_sets_df.join(components_df, "id", "left").select(
            "fingerprint", coalesce("component", "id").alias("root")
        )
        assigned_df = join_dimension(
            signatures_df, roots_df, ["fingerprint"]
        ).withColumn("component_id", coalesce("root", "doc_id"))
        is_canonical = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(
            assigned_df.select(
                "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
            )
        )


def drop_near_duplicates(
    docs_df: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all their columns, deduplicated by id."""
    assigned_df = find_near_duplicates(docs_df, similarity).dropna(subset=["doc_id"])
    duplicate_ids_df = materialize(
        assigned_df.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    repeated_rows_df = filter_by_ids(docs_df, duplicate_ids_df.filter("kept")).select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduplicated_df = (
        repeated_rows_df.groupBy("doc_id")
        .agg(max_by("row", struct("text")).alias("row"))
        .select("row.*")
    )
    return exclude_by_ids(docs_df, duplicate_ids_df).union(deduplicated_df)


def _compute_signature(similarity: SimilaritySettings, text: bytes) -> tuple:
    shingles = similarity.shingles(text)
    if not len(shingles):
        return 0, None, None, None
    minhashes = minhash(shingles)
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles),
        similarity.band_keys(minhashes),
        odd_sketch(minhashes).tobytes(),
    )


def _make_sketch_matcher(
    similarity: SimilaritySettings, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint64).reshape(
        len(tile), -1
    )
    return (
        lambda row, candidates: sketch_distances(sketches[row], sketches[candidates])
        <= similarity.max_sketch_distance
    )


def _make_exact_matcher(
    similarity: SimilaritySettings, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    shingle_sets = [
        similarity.shingles(text)
        for text in tile["text"].cast(pa.large_binary()).to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.array([odd_sketch(minhash(shingles)) for shingles in shingle_sets])

    def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
        is_match = (
            sketch_distances(sketches[row], sketches[candidates])
            <= similarity.max_sketch_distance
        )
        max_overlap = np.minimum(sizes[row], sizes[candidates])
        is_match &= (max_overlap > 0) & similarity.holds(
            max_overlap, sizes[row] + sizes[candidates]
        )
        if is_match.any():
            row_shingles = shingle_sets[row]
            filtered_candidates = candidates[is_match]
            candidate_shingles = np.concatenate(
                [shingle_sets[candidate] for candidate in filtered_candidates]
            )
            is_shared = (
                row_shingles.take(
                    np.searchsorted(row_shingles, candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            intersection_sizes = np.add.reduceat(
                is_shared,
                lengths_to_offsets(sizes[filtered_candidates])[:-1],
                dtype=np.int64,
            )
            is_match[np.flatnonzero(is_match)] = similarity.holds(
                intersection_sizes, sizes[row] + sizes[filtered_candidates]
            )
        return is_match

    return match_candidates
