"""Brute-force DuckDB SQL equivalents of ``queries``, limited to the results that SQL can express."""

import string

_TEXT = "coalesce(text, '')"


def _lower_ascii(sql_expr: str) -> str:
    return (
        f"translate({sql_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )


DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_lower_ascii(_TEXT)}, '[^\x20\x09-\x0D]+') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later) AS shingle
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 3, 0)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other HAVING 100 * count(*) >= 85 * (max(a.n_shingles + b.n_shingles) - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

# The verdict is null when no rule matches, since those pages are classified from the link graph.
URL_RULE_VERDICTS = f"""
WITH rules(ruling, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')),
located AS (
    SELECT page_id, {_lower_ascii("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, ruling AS verdict
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

BASE_NOTICE_POSITIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_lower_ascii(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
ahead AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later, '') AS phrase
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)),
notices(notice, label) AS (
    VALUES ('cc by ', 'cc-by'), ('general public license ', 'gpl'), ('all rights reserved ', 'reserved')),
found AS (FROM ahead JOIN notices ON starts_with(phrase, notice))
SELECT doc_id, max(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

_FINITE_VECTORS = """
SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)"""

BEST_MATCHES = f"""
WITH vectors AS (SELECT vec_id, [floor(64 * x) FOR x IN vector] AS levels FROM ({_FINITE_VECTORS})),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.levels, c.levels)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS MATERIALIZED ({_FINITE_VECTORS} AND len([x FOR x IN embedding IF x <> 0]) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.vector, c.vector) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""
