"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS content
    FROM lines WHERE content != ''
), windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER w AS last_line,
           [content, lead(content) OVER w, lead(content, 2) OVER w] AS passage
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY number) QUALIFY last_line IS NOT NULL
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS is_covered
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first_line) > 1)
), spans AS (
    SELECT doc_id, {first_line: min(number)::INT, last_line: max(number)::INT} AS span
    FROM (SELECT *, number - row_number() OVER (PARTITION BY doc_id ORDER BY number) AS run FROM covered)
    GROUP BY doc_id, run
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_covered IS NULL), '') AS remaining,
           count(*) AS n_lines, count(is_covered) AS n_removed_lines
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, remaining AS text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
       coalesce(removed, []) AS removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
LEFT JOIN (SELECT doc_id, list(span ORDER BY span) AS removed FROM spans GROUP BY doc_id) USING (doc_id)
"""

QUALITY_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM places QUALIFY len(passage) = 8
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 8))
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 15 * n_words AND 5 * n_symbols <= n_words
           AND 2 * n_dup_lines <= len(lines) AND 5 * len(regexp_extract_all(body, '\p{Lu}')) <= 2 * word_chars
           AND 5 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) <= 2 * n_words
           AND 10 * len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t]*\r?$')) <= 3 * greatest(len(lines), 5) AS kept
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY doc_id) USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH measured AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           if(strlen(html) >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       replace(replace(replace(coalesce(url, 'about:blank'), ' ', '%20'), chr(13), '%0D'), chr(10), '%0A') AS url,
       true AS is_intact
FROM measured
"""
