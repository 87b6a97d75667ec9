"""Detect credentials and distinguish live secrets from examples by their frequency across the corpus.

Regexes find the candidates, and only hashes of their values are shuffled. A value that appears in many
repositories across many owners is assumed to be copied from documentation. Any other value that does
not look like a placeholder is classified as live. The scan uses only built-in Spark expressions.
"""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    decode,
    encode,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from moundline.llm.selection import filter_by_ids, exclude_by_ids
from moundline.operators.lookup import join_dimension
from moundline.sources.scratch import materialize, temporary_folder


class SecretKind(NamedTuple):
    """A kind of credential. A match is reported if its ``value_group`` has at least ``min_length`` characters."""

    name: str
    pattern: str
    value_group: int = 0
    min_length: int = 1


GENERIC_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{14,}"),
    SecretKind("hex", r"[0-9a-f]{16,}"),
)
# The published formats of some widely used tokens and keys.
ISSUER_KINDS = (
    SecretKind("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretKind("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretKind(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}",
    ),
    SecretKind(
        "pem",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
KINDS = (*GENERIC_KINDS, *ISSUER_KINDS)

LIVE = "live"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"
_PLACEHOLDER_PATTERN = r"(?i)example|changeme|placeholder|your[_-]|x{8}|^(.)\1*+$"


@dataclass(frozen=True)
class OwnershipSettings:
    """The repository and owner column names, and the thresholds for classifying a value as an example."""

    repository: str = "doc_id"
    owner: str = "source"
    min_repositories: int = 5
    min_owners: int = 3


def find_secrets(
    docs: DataFrame, ownership: OwnershipSettings = OwnershipSettings()
) -> DataFrame:
    """Scan each document's full text and return a materialized DataFrame with one row per candidate secret.

    Columns: ``doc_id``, ``text_hash``, ``kind``, the match's ``start`` and ``end``, ``value_start``
    (0-based code point offsets, end exclusive), ``secret_hash``, ``n_repositories``, ``n_owners`` and
    ``status``. Matches of the same kind are leftmost and non-overlapping; different kinds may overlap.

    Null texts, empty texts and empty input produce no candidates. A null repository or owner counts as
    one distinct value. Duplicate rows are reported once. Other columns are ignored.
    """
    text = col("text")
    doc_matches = docs.select(
        "doc_id",
        text,
        col(ownership.repository).alias("repository"),
        col(ownership.owner).alias("owner"),
    ).select(
        "doc_id",
        "repository",
        "owner",
        xxhash64(text).alias("text_hash"),
        concat(*(_find_matches(text, kind) for kind in KINDS)).alias("matches"),
    )
    # With a non-outer generator, the optimizer would add a filter that evaluates the regexes a second time.
    exploded = (
        doc_matches.select("*", inline_outer("matches"))
        .drop("matches")
        .filter(col("kind").isNotNull())
    )
    with temporary_folder(docs.sparkSession, "candidates") as temp_dir:
        candidates = materialize(exploded, temp_dir)
        ownership_counts = (
            candidates.select("secret_hash", "owner", "repository")
            .distinct()
            .groupBy("secret_hash", "owner")
            .count()
            .groupBy("secret_hash")
            .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
        )
        is_example = (col("n_repositories") >= ownership.min_repositories) & (
            col("n_owners") >= ownership.min_owners
        )
        status = (
            when(is_example, EXAMPLE)
            .when(col("is_placeholder"), PLACEHOLDER)
            .otherwise(LIVE)
        )
        with_counts = join_dimension(
            candidates.drop("repository", "owner").distinct(),
            ownership_counts,
            ["secret_hash"],
        )
        return materialize(
            with_counts.withColumn("status", status).drop("is_placeholder")
        )


def redact_secrets(
    docs: DataFrame,
    ownership: OwnershipSettings = OwnershipSettings(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace the value of every live credential in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping values share one mask. Examples, placeholders and all other text, including nulls, are unchanged.
    """
    live_secrets = find_secrets(docs, ownership).filter(col("status") == LIVE)
    span = struct(col("value_start").alias("start"), "end")
    spans = live_secrets.groupBy(xxhash64("doc_id", "text_hash").alias("key")).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    affected_docs = filter_by_ids(docs, live_secrets).select(
        xxhash64("doc_id", xxhash64("text")).alias("key"), struct("*").alias("row")
    )
    text = coalesce(_mask_spans(col("row.text"), col("spans"), mask), "row.text")
    redacted = join_dimension(affected_docs, spans, ["key"]).select(
        col("row").withField("text", text).alias("row")
    )
    return exclude_by_ids(docs, live_secrets).union(redacted.select("row.*"))


def _find_matches(text: Column, kind: SecretKind) -> Column:
    """Return the matches for ``kind``, with offsets computed from the cumulative lengths of matches and gaps."""

    def build_match_struct(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, kind.pattern, kind.value_group)
            if kind.value_group
            else match
        )
        return struct(
            lit(kind.name).alias("kind"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            (end - length(value)).alias("value_start"),
            sha2(value, 256).alias("secret_hash"),
            value.rlike(_PLACEHOLDER_PATTERN).alias("is_placeholder"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, kind.pattern), 1, F.size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        match_structs = zip_with(
            matches,
            _running(operator.add, segment_lengths, F.size(matches)),
            build_match_struct,
        )
        valid_matches = F.filter(
            match_structs,
            lambda match: match["end"] - match["value_start"] >= kind.min_length,
        )
        return when(F.size(matches) > 0, valid_matches).otherwise(array())

    # The one-element array binds the matches to a lambda variable, so a text with no matches is scanned only once.
    return transform(
        array(regexp_extract_all(text, lit(kind.pattern), 0)), locate_matches
    )[0]


def _running(
    combine: Callable[[Column, Column], Column], values: Column, size: Column
) -> Column:
    """Compute prefix sums or maxima by doubling, in O(n log n). Appending to an array in a fold would be O(n^2)."""

    def combine_shifted(acc: Column, step: Column) -> Column:
        offset = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return aggregate(sequence(lit(0), log2(size).cast("int")), values, combine_shifted)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace sorted spans with ``mask``. Slices in UTF-32, since each UTF-8 substring would rescan from the start."""
    starts = concat(array(lit(0)), _running(greatest, spans["end"], F.size(spans)))
    ends = concat(spans["start"], array(length(text)))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("length")),
    )
    gaps = F.filter(gaps, lambda gap: gap["length"] >= 0)

    def extract_gap(utf32: Column, gap: Column) -> Column:
        # Prepend a byte order mark, otherwise the decoder would strip one that the gap itself starts with.
        with_bom = concat(
            lit(BOM_UTF32_BE), substr(utf32, 4 * gap["start"] + 1, 4 * gap["length"])
        )
        return decode(with_bom, "UTF-32")

    gap_texts = transform(
        array(encode(text, "UTF-32")),
        lambda utf32: transform(gaps, lambda gap: extract_gap(utf32, gap)),
    )
    return array_join(gap_texts[0], mask)
