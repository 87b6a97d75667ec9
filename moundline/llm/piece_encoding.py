"""SentencePiece encoding and decoding of whole documents.

Texts are split into words at boundaries that no piece can span, and ``piece_lattice`` segments each
distinct word in the corpus once. Joining every word occurrence to its ids would shuffle many times
the corpus size, so each block of documents is dictionary-encoded into distinct words and compressed
indices. Only the dictionaries are joined, so even a hot key appears just once per block.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    get,
    lit,
    make_valid_utf8,
    nullif,
    substr,
    transform,
    unhex,
)
from sentencepiece import SentencePieceProcessor

from moundline.functions.common import constant_array
from moundline.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    split_batches_by_bytes,
    iter_key_runs,
)
from moundline.llm.piece_lattice import segment_words, word_key
from moundline.llm.piece_model import PieceModel
from moundline.session import limit_arrow_batch_size, get_shuffle_partitions

BLOCK_BYTES = 32 << 20

_BLOCK_SCHEMA = "block bigint, is_words boolean, content binary"
_WORD_SCHEMA = "block bigint, word string"
_BUNDLE_SCHEMA = "block bigint, content binary"
_ENTRY_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})
_BATCHES_PER_BUNDLING = 32


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    carried: Sequence[str] = ("doc_id",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each text into the same ``ids`` as SentencePiece, passing through the ``carried`` columns.

    Null or empty text produces no ids. Every row is encoded, even with a null or duplicate id, and empty
    input returns no rows. Other columns are ignored. ``block_bytes`` sets how much text a task buffers and
    does not affect the result. Without byte fallback, each unknown character maps to one unknown id.
    """
    limit_arrow_batch_size(docs.sparkSession)
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    texts = docs.select(*carried, coalesce("text", lit("")).alias("text"))
    ddl = f"{texts.drop('text').schema.toDDL()}, ids array<int>"
    to_blocks = partial(
        _to_blocks, model.proto, [edge.piece for edge in model.edges], block_bytes
    )
    # Sort so that blocks are deterministic across task retries.
    blocks = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        to_blocks, _BLOCK_SCHEMA
    )
    blocks = blocks.repartition(n_partitions, "block")

    words = blocks.mapInArrow(_explode_block_words, _WORD_SCHEMA).withColumn(
        "key", word_key(col("word"))
    )
    words = words.select(
        "block", "key", nullif("word", "key").alias("long_word")
    ).filter(col("key").isNotNull())
    # Segmentation is CPU-heavy per byte, so fix the partition count to stop AQE from coalescing by size.
    words = words.repartition(n_partitions, "key")
    word = coalesce("long_word", "key").alias("word")
    # Reference every column here so that both sides of the join can reuse the same shuffle exchange.
    distinct = (
        words.groupBy("key", "long_word")
        .agg(F.min("block").alias("block"))
        .dropna(subset=["block"])
    )
    entries = words.join(
        segment_words(distinct.select("key", word), model), "key", "left"
    ).select("block", word, "ids")
    bundles = entries.mapInArrow(_bundle_entries, _BUNDLE_SCHEMA).repartition(
        n_partitions, "block"
    )
    cogrouped = blocks.groupBy("block").cogroup(bundles.groupBy("block"))
    schema = arrow_schema(ddl)
    return cogrouped.applyInArrow(
        lambda left, right: _resolve_word_references(left, right, schema), ddl
    )


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode piece ids to text, returning null for null input.

    Null or out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    A round trip returns the normalized text, with any U+2581 replaced by a space.
    """
    # Concatenate as hex, since byte-fallback pieces are not valid UTF-8 on their own.
    surfaces = [surface.hex() for surface in model.surfaces]
    lookup = constant_array(surfaces)
    hex_text = array_join(
        transform(ids, lambda piece_id: get(lookup, piece_id)),
        "",
        surfaces[model.unknown_id],
    )
    text = make_valid_utf8(unhex(hex_text).cast("string"))
    if not model.adds_leading_space:
        return text
    # Bind the text to a lambda variable via a one-element array so that it is decoded only once.
    return transform(
        array(text),
        lambda decoded: substr(decoded, decoded.startswith(" ").cast("int") + 1),
    )[0]


class _WordSplitter:
    """Normalizes texts and splits them between characters that are never adjacent in any piece."""

    def __init__(self, proto: bytes, pieces: list[str]) -> None:
        self._model = SentencePieceProcessor(model_proto=proto)
        bigrams = {bigram for piece in pieces for bigram in pairwise(map(ord, piece))}
        alphabet, bigram_indices = np.unique(
            np.array(list(bigrams), np.int64), return_inverse=True
        )
        self._number_of = np.full(0x110000, len(alphabet), np.int32)
        self._number_of[alphabet] = np.arange(len(alphabet))
        self._is_cut = np.ones((len(alphabet) + 1,) * 2, bool)
        self._is_cut[tuple(bigram_indices.reshape(-1, 2).T)] = False

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the words in all texts, and each text's offset into it."""
        normalized = [self._model.normalize(text) for text in texts.to_pylist()]
        text_starts = lengths_to_offsets(list(map(len, normalized)))
        joined = "".join(normalized)
        char_indices = self._number_of.take(
            np.frombuffer(joined.encode("utf-32-le"), "<u4")
        )
        is_word_start = np.ones(len(joined) + 1, bool)
        is_word_start[1:-1] = self._is_cut.take(
            char_indices[:-1] * len(self._is_cut) + char_indices[1:]
        )
        is_word_start[text_starts] = True
        word_starts = np.flatnonzero(is_word_start)

        utf8 = joined.encode() + b"\0"
        byte_starts = np.flatnonzero(np.frombuffer(utf8, np.uint8) & 0xC0 != 0x80)[
            word_starts
        ].astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(byte_starts), pa.py_buffer(utf8)
        )
        return words, np.searchsorted(word_starts, text_starts)


def _to_blocks(
    proto: bytes, pieces: list[str], block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per block: a row with its word dictionary, then rows of dictionary-encoded documents."""
    splitter = _WordSplitter(proto, pieces)
    dictionary = pa.array([], pa.string())
    doc_payloads = []
    n_bytes = 0
    for batch in split_batches_by_bytes(batches, block_bytes // 16 + 1):
        words, offsets = splitter.split(batch["text"])
        # Indices are assigned in order of first appearance, so those of existing words stay stable.
        encoded = pa.concat_arrays([dictionary, words]).dictionary_encode()
        word_indices = pa.ListArray.from_arrays(
            offsets, encoded.indices[len(dictionary) :]
        )
        doc_payloads.append(
            _serialize_batch(
                batch.drop_columns("text").append_column("ids", word_indices)
            )
        )
        dictionary = encoded.dictionary
        n_bytes = n_bytes + batch.nbytes
        if n_bytes >= block_bytes:
            yield _build_block(dictionary, doc_payloads)
            dictionary = dictionary[:0]
            doc_payloads = []
            n_bytes = 0
    if doc_payloads:
        yield _build_block(dictionary, doc_payloads)


def _build_block(dictionary: pa.Array, doc_payloads: list[bytes]) -> pa.RecordBatch:
    """Build a block's rows, keyed by a hash of its dictionary. Blocks with identical dictionaries can safely merge."""
    payloads = [_serialize_batch(pa.record_batch({"word": dictionary})), *doc_payloads]
    block_id = xxhash.xxh3_64_intdigest(payloads[0]) >> 1
    return pa.record_batch(
        {
            "block": [block_id] * len(payloads),
            "is_words": [True] + [False] * len(doc_payloads),
            "content": payloads,
        }
    )


def _explode_block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.filter(batch["is_words"]).to_pylist():
            words = _deserialize_batch(row["content"])["word"]
            yield pa.record_batch(
                {"block": np.full(len(words), row["block"]), "word": words}
            )


def _bundle_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group ``(word, ids)`` entries by block and compress them to less than half their size as rows."""
    for batch_group in batched(batches, _BATCHES_PER_BUNDLING):
        entries = pa.concat_batches(batch_group).sort_by("block")
        block_ids = entries["block"].to_numpy()
        runs = list(iter_key_runs(block_ids))
        payloads = [
            _serialize_batch(entries[start:end].drop_columns("block"))
            for start, end in runs
        ]
        yield pa.record_batch(
            {"block": [block_ids[start] for start, _ in runs], "content": payloads}
        )


def _resolve_word_references(
    block: pa.Table, bundles: pa.Table, schema: pa.Schema
) -> pa.Table:
    """Replace the dictionary indices in a block's documents with each word's piece ids."""
    entry_batches = (
        _deserialize_batch(payload).cast(_ENTRY_SCHEMA)
        for payload in bundles["content"].to_pylist()
    )
    entries = pa.Table.from_batches(entry_batches, _ENTRY_SCHEMA)
    dictionary = _deserialize_batch(
        block["content"].filter(block["is_words"])[0].as_py()
    )["word"]
    ids_by_word = (
        entries["ids"].take(pc.index_in(dictionary, entries["word"])).combine_chunks()
    )
    if ids_by_word.null_count:
        raise RuntimeError("The documents changed while they were being encoded")
    encoded_batches = []
    for payload in block["content"].filter(pc.invert(block["is_words"])).to_pylist():
        batch = _deserialize_batch(payload)
        ids_by_occurrence = ids_by_word.take(batch["ids"].values)
        ids = pa.ListArray.from_arrays(
            ids_by_occurrence.offsets.take(batch["ids"].offsets),
            ids_by_occurrence.values,
        )
        encoded_batches.append(
            pa.record_batch([*batch.columns[:-1], ids], schema=schema)
        )
    return pa.Table.from_batches(encoded_batches, schema)


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize to Parquet, using byte-stream-split encoding for ids because their high bytes vary little."""
    sink = pa.BufferOutputStream()
    encodings = {"ids.list.element": "BYTE_STREAM_SPLIT", "word": "DELTA_BYTE_ARRAY"}
    pq.write_table(
        pa.table(batch),
        sink,
        use_dictionary=False,
        column_encoding=encodings,
        compression="zstd",
    )
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: bytes) -> pa.RecordBatch:
    table = pq.ParquetFile(pa.py_buffer(payload)).read(use_threads=False)
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.column_names
    )
