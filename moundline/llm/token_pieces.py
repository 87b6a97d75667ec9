"""Tokenize documents and split them into pieces that fit in a training sequence."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import Punctuation

from moundline.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    split_batches_by_bytes,
    select_texts,
)

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 48 << 20
_PORTION_BYTES = 4 << 20
_WORDS_PER_CALL = 256
_SPACING_PROBE = " One  two's,\n3.\tfour "
_PLAIN_WORD = "^[A-Za-z]+[.,]?$"
_PLAIN_PROBE = [
    "a",
    "I.",
    "The",
    "camelCase,",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ.",
    "abcdefghijklmnopqrstuvwxyz" * 8,
]


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces one piece containing only ``eos_id``.
    Each row is a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = arrow_schema(PIECE_SCHEMA)
    # A Python worker keeps its copy of a broadcast value, so the word cache is reused across tasks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encode" not in worker_cache.value:
            worker_cache.value["encode"] = _make_encoder(tokenizer_json)
        encode = worker_cache.value["encode"]
        for batch in split_batches_by_bytes(batches, _PORTION_BYTES):
            encoded = encode(batch["text"].cast(pa.string()))
            offsets = encoded.offsets.to_numpy()
            ids, doc_lengths = (
                np.insert(
                    encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], eos_id
                ),
                np.diff(offsets) + 1,
            )
            piece_counts = -(-doc_lengths // max_length)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * max_length, max_length
            )
            piece_bytes = [
                piece.tobytes()
                for piece in np.split(ids, np.cumsum(piece_lengths)[:-1])
            ]
            columns = [
                batch["doc_id"].take(doc_indices),
                piece_indices,
                piece_indices * max_length,
                piece_lengths,
                piece_bytes,
            ]
            yield pa.record_batch(columns, schema=schema)

    return select_texts(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)


def _make_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes an array of texts as token ids."""
    # Spark already runs one task per core, so a thread pool per task would only add time and memory overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    full_text_ids = _tokenize(tokenizer, [_SPACING_PROBE])
    per_word_ids = _tokenize(tokenizer, _SPACING_PROBE.split())
    if full_text_ids.values.equals(per_word_ids.values):
        return _WordEncoder(tokenizer).encode
    return lambda texts: _tokenize(tokenizer, texts.to_pylist())


def _tokenize(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.ListArray:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [np.array(encoding.ids, ID_TYPE) for encoding in encodings],
        pa.list_(pa.uint32()),
    )


class _WordEncoder:
    """An encoder that caches token ids per distinct word. Requires a tokenizer that discards whitespace."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = Punctuation()
        # Words never contain a newline, so a newline token can delimit many words in a single call.
        for tok in (self._tokenizer, self._bare):
            tok.add_tokens([AddedToken("\n", normalized=False)])
        fast_path_ids = _tokenize(self._bare, map(str.lower, _PLAIN_PROBE))
        self._has_shortcut = fast_path_ids.equals(_tokenize(tokenizer, _PLAIN_PROBE))
        self._narrow_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))
        self._words, self._word_ids = pa.array([], pa.string()), self._tokenize_words(
            tokenizer, []
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget_newer_half()
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        cache_indices = self._learn(dict_encoded.dictionary)
        per_word_ids = self._word_ids.take(cache_indices).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            per_word_ids.offsets.take(words.offsets), per_word_ids.values
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are not yet cached."""
        # This argument order builds the hash table from the few input words instead of the entire cache.
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._ids_of(new_words)])
        return cache_indices

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be cached first."""
        n_retained = len(self._words) // 2
        self._words, self._word_ids = (
            self._words[:n_retained],
            self._word_ids[:n_retained],
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words. Plain words skip the slow regexes if those only lowercase them and split off punctuation."""
        use_fast_path = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD), self._has_shortcut
        )
        slow_path_ids = self._tokenize_words(
            self._tokenizer, words.filter(pc.invert(use_fast_path)).to_pylist()
        )
        fast_path_ids = self._tokenize_words(
            self._bare, pc.ascii_lower(words.filter(use_fast_path)).to_pylist()
        )
        return pa.concat_arrays([slow_path_ids, fast_path_ids]).take(
            pc.sort_indices(pc.sort_indices(use_fast_path))
        )

    def _tokenize_words(self, tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
        texts = ("\n".join(batch) + "\n" for batch in batched(words, _WORDS_PER_CALL))
        ids = _tokenize(tokenizer, texts).values.to_numpy()
        newline_indices = np.flatnonzero(ids == tokenizer.token_to_id("\n"))
        offsets = lengths_to_offsets(np.diff(newline_indices, prepend=-1) - 1)
        return pa.ListArray.from_arrays(
            offsets, np.delete(ids, newline_indices).astype(self._narrow_type)
        )
