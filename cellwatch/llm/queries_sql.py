"""DuckDB reference SQL for two corpus queries, used by the tests to verify their results."""

TEXT_MEASUREMENTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first,
        unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)]) AS phrase
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT word) AS covered
    FROM (SELECT doc_id, unnest(range(first, first + 8)) AS word
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

DOCUMENTS_WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS position FROM documents)),
spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT [source]) >= 10 AS shared FROM lines GROUP BY bare),
cleaned AS (
    SELECT doc_id, count(*) FILTER (shared) AS removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT shared), '') AS rest
    FROM lines JOIN spread USING (bare) GROUP BY doc_id)
SELECT doc_id, source, rest AS text, coalesce(removed, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
