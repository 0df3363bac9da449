"""DuckDB SQL for the contamination report and for the columns of other reports that do not depend on a model."""

import string

_LOWERCASE_EXPR = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_DOCUMENTS_CTE = f"docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents)"

CONTAMINATION_SQL = f"""
    WITH {_DOCUMENTS_CTE},
    items AS (SELECT item_id, {_WORDS_EXPR} AS words, least(len(words), 10) AS size FROM benchmark),
    windows AS (
        SELECT item_id, size,
               unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
        FROM items WHERE size > 0),
    sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs),
    stretches AS (
        SELECT row_no, unnest(range(len(words) - size + 1)) AS start,
               unnest([array_to_string(words[i + 1:i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS passage
        FROM sized),
    hits AS (
        SELECT row_no, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (passage)),
    found AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
    FROM docs LEFT JOIN found USING (row_no)
"""

LICENSE_PHRASES_SQL = f"""
    WITH {_DOCUMENTS_CTE},
    placed AS (SELECT row_no, unnest(range(len(words))) AS start, unnest(words) AS word FROM docs),
    places AS (
        SELECT row_no, start, string_agg(word || ' ', '') OVER onward AS passage,
               CASE WHEN passage = 'under the mit license ' THEN 'mit'
                    WHEN passage = 'apache license version 2 ' THEN 'apache-2'
                    WHEN starts_with(passage, 'cc by nc ') THEN 'cc-by-nc' END AS label
        FROM placed
        WINDOW onward AS (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)),
    found AS (
        SELECT row_no, count(*) AS n_base, min(start) AS first_word, max(start) AS last_word,
               string_agg(DISTINCT label, ',' ORDER BY label) AS listed
        FROM places WHERE label IS NOT NULL GROUP BY row_no)
    SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
           coalesce(listed, '') AS base_labels
    FROM docs LEFT JOIN found USING (row_no)
"""

SECRET_COUNTS_SQL = r"""
    SELECT doc_id,
           len([found FOR found IN regexp_extract_all(
               whole, '(?i:password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 1
           ) IF length(found) >= 8]) AS n_assign,
           len([found FOR found IN regexp_extract_all(whole, 'AKIA[A-Z0-9]+') IF length(found) >= 16]) AS n_access,
           len([found FOR found IN regexp_extract_all(whole, '[0-9a-f]+') IF length(found) >= 32]) AS n_hex
    -- Other characters than ASCII are masked, as DuckDB would fold two of them onto s and k.
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[^\x00-\x7F]', '?', 'g') AS whole FROM documents)
"""
