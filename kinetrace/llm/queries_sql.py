"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

BASE_TEXT_STATISTICS = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five FROM placed
),
repeated AS (SELECT * FROM windows WHERE place >= 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS word_place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

# Only valid for documents with at most one license notice, worded exactly as below.
LICENSES_OF_ONE_LINE_NOTICES = """
SELECT doc_id, CASE
    WHEN contains(text, 'Licensed under the Apache License, Version 2.0.') THEN 'Apache-2.0'
    WHEN contains(text, 'Released under the MIT License.') THEN 'MIT'
    WHEN contains(text, 'licensed under the GNU General Public License, version 3.') THEN 'GPL-3.0-only'
    WHEN contains(text, 'Licensed under CC BY-NC 4.0.') THEN 'CC-BY-NC-4.0'
    WHEN contains(text, 'All rights reserved.') THEN 'LicenseRef-All-Rights-Reserved'
    ELSE 'NONE' END AS license
FROM documents
"""
