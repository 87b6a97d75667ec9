"""Score texts for toxicity with a factorization machine over hashed terms.

Each text is represented by the set of its case-folded words and their stems, which let the model
generalize across word forms. Besides a weight per term, the model learns pairwise interactions, such
as a harsh word co-occurring with the mention of a group, each of which is harmless alone.
"""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from moundline.llm.batches import map_texts
from moundline.llm.factorization import (
    FactorizationMachine,
    FitSettings,
    lookup_term_indices,
)
from moundline.llm.selection import filter_by_ids
from moundline.session import limit_arrow_batch_size
from moundline.sources.scratch import materialize, temporary_folder

THRESHOLD = 0.3

_WORD = re.compile(r"\w+")
_STEM_LENGTH = 4


def hash_terms(text: bytes) -> np.ndarray:
    """Return the sorted 32-bit hashes of a text's distinct words and stems."""
    words = set(_WORD.findall(text.decode(errors="replace").casefold()))
    terms = words | {
        word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH
    }
    return np.sort(
        np.fromiter(
            map(xxhash.xxh32_intdigest, map(str.encode, terms)), np.uint32
        ).view(np.int32)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 8192,
    settings: FitSettings = FitSettings(),
) -> FactorizationMachine:
    """Fit a model on the full text of the documents that have a ``toxic`` label (0 or 1) in ``labels``.

    Training uses a seeded uniform sample of at most ``max_examples`` labelled documents. Spark hashes
    their terms and selects the ``max_terms`` most informative ones; only that bounded matrix is collected
    to the driver. Null labels and labels with no matching document are skipped. A duplicate document counts
    once, and is toxic if any of its labels is. With no labels, every text scores 0.1.
    """
    doc_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        sampled_labels = doc_labels.orderBy(
            xxhash64(lit(settings.seed), "doc_id"), "doc_id"
        ).limit(max_examples)
        sampled_labels = materialize(sampled_labels, temp_dir)
        doc_terms = map_texts(
            filter_by_ids(docs, sampled_labels),
            lambda text: (hash_terms(text),),
            "terms array<int>",
        )
        deduplicated = doc_terms.groupBy("doc_id").agg(F.max("terms").alias("terms"))
        examples = materialize(
            deduplicated.join(broadcast(sampled_labels), "doc_id"), temp_dir
        )
        vocab_hashes = _select_informative_terms(examples, max_terms)

        @arrow_udf("array<int>")
        def to_term_indices(term_sets: pa.Array) -> pa.Array:
            return pa.array(
                [
                    lookup_term_indices(terms.values.to_numpy(), vocab_hashes)
                    for terms in term_sets
                ],
                pa.list_(pa.int32()),
            )

        matrix = (
            examples.select("doc_id", "label", to_term_indices("terms").alias("slots"))
            .toArrow()
            .sort_by("doc_id")
        )
    row_indices = pc.list_parent_indices(matrix["slots"])
    term_indices = pc.list_flatten(matrix["slots"])
    arrays = (
        np.array(column, np.intp)
        for column in (row_indices, term_indices, matrix["label"])
    )
    return FactorizationMachine.fit(vocab_hashes, *arrays, settings)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return each row's ``doc_id`` and a toxicity ``score`` from 0 to 1, based only on its full text.

    A null or empty text is scored from the model's bias alone. Rows are scored independently without a
    shuffle, so null and duplicate ids pass through and empty input gives empty output.
    """
    return map_texts(
        docs, lambda text: (model.probability(hash_terms(text)),), "score double"
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, with all columns. Runs in one pass without a shuffle."""
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("boolean")
    def is_non_toxic(texts: pa.Array) -> pa.Array:
        scores = (
            model.probability(hash_terms(text or b""))
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array((score < threshold for score in scores), pa.bool_())

    return docs.filter(is_non_toxic("text"))


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Return the sorted hashes of the terms with the highest information gain, among those seen at least twice."""
    n_examples, n_toxic = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()

    def weighted_entropy(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, -count * log(count / total)).otherwise(0)
            for count in (toxic, total - toxic)
        )

    toxic, total = col("toxic"), col("total")
    top_terms = (
        examples.select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.count("*").alias("total"), F.sum("label").alias("toxic"))
        .filter(total > 1)
        .orderBy(
            weighted_entropy(toxic, total)
            + weighted_entropy(n_toxic - toxic, n_examples - total),
            "term",
        )
        .limit(max_terms)
    )
    return np.sort(np.array([row.term for row in top_terms.collect()], np.int32))
