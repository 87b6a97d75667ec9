"""Allow or block pages using explicit rules, falling back to the link graph when no rule matches.

Seed hosts come from the rules and from suspect words in host names. Trust propagates from trusted hosts
along outgoing links, since good sites link to good sites. Distrust propagates backwards from blocked
hosts to the sites that link to them.
"""

import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    exists,
    explode,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
)

from moundline.llm.pagerank import personalised_pagerank
from moundline.operators.lookup import join_dimension
from moundline.sources.scratch import materialize, temporary_folder

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# Words commonly found in the host names of gambling, adult and spam sites.
SUSPECT_WORDS = (
    "bets",
    "betting",
    "casino",
    "gambling",
    "poker",
    "porn",
    "viagra",
    "warez",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """Parameters for propagating trust and distrust, and the thresholds for blocking a host.

    Every seed starts with a mass of 1, so the thresholds are independent of graph size. A host
    is blocked if its distrust is at least ``min_distrust`` and exceeds ``trust_weight`` times its trust.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    min_distrust: float = 0.01
    trust_weight: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
    suspect_words: Collection[str] = SUSPECT_WORDS,
) -> DataFrame:
    """Classify pages ``(page_id, url, html)`` using any number of ``rules`` that follow ``RULE_SCHEMA``.

    Returns ``page_id``, ``host``, ``path``, the applied ``rule`` or null, ``verdict``, and the host's
    ``trust`` and ``distrust``. A rule matches pages on its host and all subdomains by path prefix.
    The longest match takes precedence, and block overrides allow on a tie. A host is a blocked seed if rules
    block most of its pages or an alphabetic token in its name equals one of the lowercase ``suspect_words``.
    Otherwise it is a trusted seed if rules allow more of its pages than they block.

    A URL that is null or lacks ``://`` has an empty host and path. Such pages, and hosts unreachable from
    any seed, are allowed. Null HTML has no links. Every row is classified, even if its id is null or
    duplicated, and empty input gives empty output. Other columns are ignored.
    """
    url = coalesce("url", lit(""))
    links = transform(regexp_extract_all("html", lit(_LINKED_HOST), 1), _lower_ascii)
    parsed_pages = materialize(
        pages.select(
            "page_id",
            _lower_ascii(regexp_extract(url, _URL, 1)).alias("host"),
            regexp_extract(url, _URL, 2).alias("path"),
            array_distinct(links).alias("links"),
        )
    )
    rules_by_host = materialize(
        _match_rules_to_hosts(parsed_pages.select("host").distinct(), rules)
    )
    matching_rules = F.filter(
        "rules", lambda rule: startswith(col("path"), rule["path"])
    )
    pages_with_rules = join_dimension(parsed_pages, rules_by_host, ["host"]).withColumn(
        "ruling", array_max(matching_rules)
    )

    with temporary_folder(pages.sparkSession, "links") as temp_dir:
        edges = materialize(_build_host_edges(parsed_pages), temp_dir)
        ranks = personalised_pagerank(
            edges,
            _build_seeds(pages_with_rules, suspect_words),
            propagation.damping,
            propagation.tolerance,
        )
    host_scores = ranks.groupBy(col("node").alias("host")).agg(
        *(
            F.sum(when(col("graph") == graph, col("mass"))).alias(graph)
            for graph in ("trust", "distrust")
        )
    )
    trust = coalesce("trust", lit(0.0))
    distrust = coalesce("distrust", lit(0.0))
    is_distrusted = (distrust >= propagation.min_distrust) & (
        distrust > propagation.trust_weight * trust
    )
    return join_dimension(pages_with_rules, host_scores, ["host"]).select(
        "page_id",
        "host",
        "path",
        col("ruling.rule"),
        coalesce("ruling.verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules_to_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains as structs, where the greatest takes precedence."""
    n_labels = regexp_count("host", lit(r"\.")) + 1
    depths = sequence(
        lit(1), least(n_labels, lit(rules.agg(F.max(n_labels)).first()[0] or 1))
    )
    domains = transform(
        depths, lambda depth: call_function("substring_index", "host", lit("."), -depth)
    )
    domain = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(domain, path)
    rule_struct = struct(
        length(rule_name).alias("length"),
        "verdict",
        rule_name.alias("rule"),
        path.alias("path"),
    )
    rules_by_domain = rules.select(domain.alias("domain"), rule_struct.alias("ranked"))
    host_rules = join_dimension(
        hosts.withColumn("domain", explode(domains)),
        rules_by_domain,
        ["domain"],
        "inner",
    )
    return host_rules.groupBy("host").agg(collect_set("ranked").alias("rules"))


def _build_host_edges(parsed_pages: DataFrame) -> DataFrame:
    """Build the distinct edges between different hosts: forward in the ``trust`` graph, reversed in ``distrust``."""
    links = (
        parsed_pages.select("host", explode("links").alias("link"))
        .filter("host != '' AND host != link")
        .distinct()
    )
    return links.selectExpr(
        "stack(2, 'trust', host, link, 'distrust', link, host) AS (graph, node, target)"
    )


def _build_seeds(
    pages_with_rules: DataFrame, suspect_words: Collection[str]
) -> DataFrame:
    n_allowed, n_blocked = (
        count_if(col("ruling.verdict") == verdict) for verdict in (ALLOW, BLOCK)
    )
    has_suspect_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(list(suspect_words))
    )
    graph = when(has_suspect_word | (2 * n_blocked > count("*")), "distrust").when(
        n_allowed > n_blocked, "trust"
    )
    hosts = pages_with_rules.groupBy(col("host").alias("node")).agg(
        graph.alias("graph")
    )
    return hosts.dropna().withColumn("mass", lit(1.0))
