"""Word segmentation: build a lattice by joining substrings to the piece table, then run Viterbi as an array fold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from moundline.functions.common import constant_array
from moundline.llm.piece_model import EDGE_SCHEMA, PieceModel
from moundline.sources.tables import create_small_df

# Very long words are processed in chunks of this many characters or edges to avoid quadratic cost.
_CHUNK_LENGTH = 1024
_DIGEST_LENGTH = 64


def word_key(word: Column) -> Column:
    """Return the join key stored on each of a word's edges: the word itself, or its SHA-256 digest if shorter."""
    return when(octet_length(word) < _DIGEST_LENGTH, word).otherwise(sha2(word, 256))


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return piece ``ids`` per distinct ``key``. Each ``word`` must be all known characters or a single unknown one.

    The piece table is bounded by the vocabulary size and is broadcast. If the input is already
    partitioned by key, each word's edges are joined and aggregated locally, without a shuffle.
    """
    pieces = create_small_df(words.sparkSession, model.edges, EDGE_SCHEMA)
    max_piece_length = max(len(edge.piece) for edge in model.edges)
    edge = struct(
        (col("start") + col("length")).alias("end"), "start", *pieces.columns[1:]
    )
    lattices = (
        words.withColumn(
            "skipped", explode(sequence(lit(0), length("word") - 1, lit(_CHUNK_LENGTH)))
        )
        .withColumn(
            "stretch",
            substring("word", col("skipped") + 1, _CHUNK_LENGTH + max_piece_length),
        )
        .withColumn(
            "within",
            explode(sequence(lit(0), least(length("stretch"), lit(_CHUNK_LENGTH)) - 1)),
        )
        .withColumn("start", col("skipped") + col("within"))
        .withColumn("ahead", substring("stretch", col("within") + 1, max_piece_length))
        .withColumn("length", explode(sequence(lit(1), length("ahead"))))
        .withColumn("piece", substring("ahead", 1, col("length")))
        .join(broadcast(pieces), "piece", "left")
        .filter(col("id").isNotNull() | (col("length") == 1))
        .groupBy("key")
        .agg(
            sort_array(collect_list(edge)).alias("edges"),
            F.max("length").alias("longest"),
        )
    )
    is_known = col("edges")[0]["id"].isNotNull()
    best_path = _viterbi(col("edges"), col("longest"))
    ids = when(is_known, best_path).otherwise(_byte_fallback_ids(col("key"), model))
    return lattices.select("key", ids.alias("ids"))


def _viterbi(edges: Column, max_edge_length: Column) -> Column:
    """Return the ids on the best path through edges sorted by end and start. Ties favour the longer last piece.

    The state holds the best paths to the last ``max_edge_length + 1`` positions, latest first. Spark
    copies the state for every edge, so the lookback is limited to the word's own longest edge.
    """

    def build_cell(end: Column, score: Column, rank: Column, path: Column) -> Column:
        return struct(
            end.alias("end"),
            score.alias("score"),
            rank.alias("place"),
            path.alias("path"),
        )

    def relax_edge(cells: Column, edge: Column) -> Column:
        latest = cells[0]
        lookback = latest["end"] - edge["start"]
        start_cell = get(cells, lookback)
        split_cell = get(cells, lookback - edge["seam"])
        score = start_cell["score"] + edge["score"]
        is_new_position = latest["end"] < edge["end"]
        is_allowed = (edge["seam"] == 0) | split_cell["place"].between(
            edge["first_allowed"], edge["last_allowed"]
        )
        path = concat_ws(",", start_cell["path"], edge["id"].cast("string"))
        previous_cells = F.slice(
            cells, when(is_new_position, 1).otherwise(2), max_edge_length
        )
        updated_cells = array_prepend(
            previous_cells, build_cell(edge["end"], score, edge["place"], path)
        )
        return when(
            (is_new_position | (score > latest["score"])) & is_allowed, updated_cells
        ).otherwise(cells)

    def relax_chunk(cells: Column, start: Column) -> Column:
        """Relax a chunk of edges, temporarily replacing each accumulated path with its cell index."""

        def restore_path(cell: Column) -> Column:
            prefix_idx = substring_index(cell["path"], ",", 1)
            suffix = substr(cell["path"], length(prefix_idx) + 1)
            return cell.withField(
                "path", concat(get(cells, prefix_idx.cast("int"))["path"], suffix)
            )

        indexed_cells = transform(
            cells, lambda cell, idx: cell.withField("path", idx.cast("string"))
        )
        return transform(
            aggregate(F.slice(edges, start, _CHUNK_LENGTH), indexed_cells, relax_edge),
            restore_path,
        )

    initial = array(build_cell(lit(0), lit(0.0), lit(0), lit("")))
    chunked = aggregate(
        sequence(lit(1), size(edges), lit(_CHUNK_LENGTH)), initial, relax_chunk
    )
    final_cell = when(
        size(edges) <= _CHUNK_LENGTH, aggregate(edges, initial, relax_edge)
    ).otherwise(chunked)[0]
    return split(substr(final_cell["path"], lit(2)), ",").cast("array<int>")


def _byte_fallback_ids(character: Column, model: PieceModel) -> Column:
    if not model.byte_ids:
        return array(lit(model.unknown_id))
    byte_ids = constant_array(model.byte_ids, "int")
    hex_bytes = regexp_extract_all(F.hex(character), lit(".."), 0)
    return transform(
        hex_bytes, lambda byte: get(byte_ids, conv(byte, 16, 10).cast("int"))
    )
