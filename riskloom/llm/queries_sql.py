"""DuckDB equivalents of the corpus queries, or of the parts that can be expressed in SQL."""

import string

_SPACE = r"\x20\x09-\x0D"
_WORDS = f"regexp_extract_all(coalesce(text, ''), '[^{_SPACE}]+')"
_LINES = "string_split(coalesce(text, ''), chr(10))"


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


SHARED_LINE_REMOVAL = f"""
WITH lines AS (SELECT doc_id, unnest({_LINES}) AS line, generate_subscripts({_LINES}, 1) AS position FROM documents),
keyed AS (SELECT *, {_lower_ascii(f"regexp_replace(line, '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g')")} AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER same >= 3 AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

QUALITY_BASE_COUNTS = f"""
WITH words AS (SELECT doc_id, unnest({_WORDS}) AS word, generate_subscripts({_WORDS}, 1) AS position FROM documents),
windows AS (
    SELECT doc_id, position, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS spelling
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY position)),
repeats AS (
    SELECT doc_id, count(DISTINCT position + step) AS covered
    FROM (FROM windows QUALIFY count(spelling) OVER (PARTITION BY doc_id, spelling) > 1), range(3) AS steps(step)
    GROUP BY doc_id)
SELECT doc_id, len({_WORDS}) AS n_words,
    length(regexp_replace(coalesce(text, ''), '[{_SPACE}]', '', 'g')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(filled) - len(list_distinct(filled)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM (SELECT *, list_filter({_LINES}, lambda line: regexp_matches(line, '[^{_SPACE}]')) AS filled FROM documents)
LEFT JOIN repeats USING (doc_id)"""
