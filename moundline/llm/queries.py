"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``.

Tokenizer files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from moundline.llm import exact_search, license_scan, secret_scan, toxicity, url_filter
from moundline.llm.factorization import FactorizationMachine
from moundline.llm.near_duplicates import find_near_duplicates
from moundline.llm.neighbours import nearest_neighbours
from moundline.llm.odd_sketch import SimilaritySettings
from moundline.llm.packing import pack_documents
from moundline.llm.piece_encoding import decode_ids, encode_texts
from moundline.llm.piece_model import PieceModel
from moundline.llm.sharding import assign_shards
from moundline.sources.tables import read_table, create_small_df

PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1
N_SHARDS = 8

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
# Notices whose individual occurrences are counted and located in the licence report.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the labelled ``docs``, excluding the holdout set."""
    return toxicity.fit_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, returning each piece with its ``ids`` and their checksum."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID
    ).withColumn("ids_crc32", crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum of its ids."""
    packed = pack_for_training(read_table(spark, data_dir, "documents"))
    return packed.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(docs, data_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, token count, and whether the text round-trips through decoding."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_hash", xxhash64(coalesce("text", lit("")))
    )
    encoded = encode_texts(docs, model, carried=("doc_id", "text_hash"))
    lossless = xxhash64(decode_ids(col("ids"), model)) == col("text_hash")
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        lossless.alias("round_trip"),
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.85),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by ``URL_RULES``, falling back to its host's link-graph reputation."""
    rules = create_small_df(spark, URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and restriction score, with the word positions of ``BASE_NOTICES``."""

    def format_labels(findings_col: str) -> Column:
        return array_join(
            array_sort(array_distinct(flatten(col(findings_col)["labels"]))), ","
        )

    scanned = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("findings", lambda x: x["phrase"].isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        "score",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans as ``kind:start:end``, with counts and a digest for the generic kinds.

    ``live_spans`` lists likely real, single-owner credentials. ``n_examples`` counts widely copied example values.
    """
    docs = read_table(spark, data_dir, "documents")
    generic_kinds = [kind.name for kind in secret_scan.GENERIC_KINDS]
    kind_order = array_position(
        lit([kind.name for kind in secret_scan.KINDS]), col("kind")
    )
    finding = struct(
        "start",
        kind_order,
        "kind",
        "status",
        concat_ws(":", "kind", "start", "end").alias("span"),
    )
    findings_by_doc = (
        secret_scan.find_secrets(docs)
        .groupBy("doc_id")
        .agg(collect_list(finding).alias("findings"))
    )

    def filter_spans(field: str, *values: str) -> Column:
        return F.filter("findings", lambda x: x[field].isin(*values))["span"]

    all_docs = docs.select("doc_id").join(findings_by_doc, "doc_id", "left")
    return all_docs.withColumn(
        "findings", sort_array(coalesce("findings", array()))
    ).select(
        "doc_id",
        *(
            size(filter_spans("kind", name)).cast("bigint").alias(f"n_{name}")
            for name in generic_kinds
        ),
        sha2(array_join(filter_spans("kind", *generic_kinds), ","), 256).alias(
            "base_sha256"
        ),
        array_join("findings.span", ",").alias("spans"),
        array_join(filter_spans("status", secret_scan.LIVE), ",").alias("live_spans"),
        size(filter_spans("status", secret_scan.EXAMPLE))
        .cast("bigint")
        .alias("n_examples"),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count and data mixture."""
    text = coalesce("text", lit(""))
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(doc_metadata, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for every 20th embedding, quantizing in steps of 1/64."""
    vectors = exact_search.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    return exact_search.top_inner_products(
        vectors.filter(col("vec_id") % 20 == 0), vectors, k=20
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of every 100th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)
