"""DuckDB reference queries used by the tests to verify the exact corpus reports."""

import string

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _ascii_lower_sql(text_expr: str) -> str:
    return f"translate({text_expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _tokenize_sql(table: str, text_expr: str, word_pattern: str) -> str:
    """Build a materialized CTE body that adds a row number `n` and a `words` array to `table`."""
    words_expr = f"regexp_extract_all(coalesce({text_expr}, ''), '{word_pattern}')"
    return f"MATERIALIZED (SELECT *, row_number() OVER () AS n, {words_expr} AS words FROM {table})"


def _shingles_sql(relation: str, size: int | str) -> str:
    """Build a subquery of shingles (`run`) of `size` words with one-based positions (`first`).

    A non-empty text with fewer than `size` words yields one shingle containing all of them.
    """
    return f"""(
    SELECT * EXCLUDE (text, words), least({size}, len(words)) AS length,
           array_to_string(words[first : first + {size} - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, greatest(len(words) - {size}, 0) + 2)) AS first FROM {relation})
    WHERE len(words) > 0
)"""


SUBSTRING_DEDUP = f"""
WITH docs AS {_tokenize_sql("documents", "text", _WORD_PATTERN)},
repeats AS (
    FROM {_shingles_sql("docs", 35)} WHERE length = 35 QUALIFY count(*) OVER (PARTITION BY run) > 1
),
removed AS (SELECT n, unnest(range(first, first + 35)) AS place FROM repeats),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    ANTI JOIN removed USING (n, place)
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (n)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS {_tokenize_sql("documents", _ascii_lower_sql("text"), _BARE_WORD_PATTERN)},
items AS {_tokenize_sql("benchmark", _ascii_lower_sql("text"), _BARE_WORD_PATTERN)},
windows AS (SELECT item_id::VARCHAR AS item_id, length AS size, run FROM {_shingles_sql("items", 13)}),
hits AS (
    SELECT n, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT n, item_id, unnest(range(first, first + length)) AS place
        FROM {_shingles_sql("docs, (SELECT DISTINCT size FROM windows)", "size")} JOIN windows USING (run)
    )
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (n)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS {_tokenize_sql("documents", _ascii_lower_sql("text"), _WORD_PATTERN)},
shingles AS (
    SELECT n, run, count(*) OVER (PARTITION BY n) AS size FROM {_shingles_sql("docs", 4)} GROUP BY n, run
),
links AS MATERIALIZED (
    SELECT a.n, b.n AS other
    FROM shingles a JOIN shingles b USING (run)
    GROUP BY a.n, b.n, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT n, doc_id AS reached_id FROM docs
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (n)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE n = docs.n) AS n_shingles,
       min(reached_id) AS component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs JOIN reached USING (n)
GROUP BY docs.n, doc_id
"""

_BLOCKED_WORDS_PATTERN = (
    "ads|adult|bets|betting|casino|escort|pills|poker|porn|spam|xxx"
)

URL_VERDICTS = f"""
WITH rules (verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
),
parts AS (
    SELECT page_id, row_number() OVER () AS n,
           {_ascii_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule,
       coalesce(
           verdict, if(regexp_matches(host, '(^|[^a-z])({_BLOCKED_WORDS_PATTERN})($|[^a-z])'), 'block', 'allow')
       ) AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(rule) DESC) = 1
"""
