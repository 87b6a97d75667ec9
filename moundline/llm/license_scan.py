"""Detect license notices and SPDX identifier tags in a single Aho-Corasick pass over each document's words."""

import re
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from moundline.llm import license_expressions
from moundline.llm.batches import map_texts

# Maps each notice phrase to its license label.
NOTICES = {
    "all rights reserved": "reserved",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "released into the public domain": "unlicense",
    "cc0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
}
TAG = "spdx license identifier"
MALFORMED = "malformed-tag"

_SCAN_SCHEMA = (
    "n_words bigint, score double, "
    "findings array<struct<word: bigint, phrase: string, labels: array<string>, restriction: double>>"
)
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
_WORD = re.compile(rb"[^ ]+")


class Finding(NamedTuple):
    """A matched notice or tag. ``word`` is the 0-based index of its first word."""

    word: int
    phrase: str
    labels: list[str]
    restriction: float


def scan_licenses(
    docs_df: DataFrame, notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan each row for licenses, returning ``doc_id``, ``n_words``, ``score`` and ``findings`` ordered by position.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. A notice
    matches wherever its words appear consecutively, even inside a longer notice. The expression after
    an SPDX tag is evaluated, or labelled ``MALFORMED`` if invalid. ``score`` is the highest restriction,
    excluding notices nested in a longer one: 1 for reserved rights, 0 if there are no findings.

    Null or empty text has no words and no findings. Rows are scanned independently without a shuffle,
    so null and duplicate ids pass through and empty input gives empty output. Other columns are ignored.
    """
    automaton = ahocorasick.Automaton()
    for phrase in (*notices, TAG):
        words = phrase.encode().translate(_NORMALIZATION_TABLE).split()
        automaton.add_word(_pad_words(words), (phrase, len(words)))
    automaton.make_automaton()

    def scan_text(text: bytes) -> tuple[int, float, list[Finding]]:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = sorted(
            _find_phrases(automaton, _pad_words(words)),
            key=lambda match: (match[0], -match[1]),
        )
        tag_terms = _parse_tag_terms(
            text, [(start, end) for start, end, phrase in matches if phrase == TAG]
        )
        findings, score, max_end = [], 0.0, 0
        for start, end, phrase in matches:
            terms = (
                next(tag_terms) if phrase == TAG else _get_notice_terms(notices[phrase])
            )
            findings.append(
                Finding(start, phrase, sorted(terms.licenses), terms.restriction)
            )
            if end > max_end:
                score = max(score, terms.restriction)
                max_end = end
        return len(words), score, findings

    return map_texts(docs_df, scan_text, _SCAN_SCHEMA)


def _pad_words(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that phrases match only at word boundaries."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _find_phrases(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, int, str]]:
    """Yield the start word index, exclusive end word index and phrase of each match."""
    prev_offset = n_words = 0
    for end_offset, (phrase, length) in automaton.iter(padded_text):
        n_words += padded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield n_words - length, n_words, phrase


def _get_notice_terms(label: str) -> license_expressions.LicenseTerms:
    return license_expressions.LicenseTerms(
        license_expressions.get_restriction(label), frozenset([label])
    )


def _parse_tag_terms(
    text: bytes, tag_word_ranges: list[tuple[int, int]]
) -> Iterator[license_expressions.LicenseTerms]:
    """Parse the license expression after each tag, up to the end of the line or the next tag."""
    word_spans = [
        word.span() for word in _WORD.finditer(text.translate(_NORMALIZATION_TABLE))
    ]
    tag_spans = [
        (word_spans[first][0], word_spans[end - 1][1]) for first, end in tag_word_ranges
    ]
    for (_, start), (end, _) in pairwise([*tag_spans, (len(text), None)]):
        line = text[start:end].partition(b"\n")[0].lstrip(b"\"':= \t")
        try:
            yield license_expressions.evaluate(line.decode(errors="replace"))
        except ValueError:
            yield _get_notice_terms(MALFORMED)
