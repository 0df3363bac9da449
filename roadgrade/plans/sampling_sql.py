"""DuckDB reference query for unshuffled stratified folds. Tests compare job output against this query."""

STRATIFIED_FOLDS = """
    WITH graded AS (
        SELECT accident_id, severity, min(accident_id) OVER (PARTITION BY severity) AS first_of_class,
               row_number() OVER (PARTITION BY severity ORDER BY accident_id) AS place
        FROM accidents WHERE severity IS NOT NULL),
    dealt AS (SELECT severity, (row_number() OVER (ORDER BY first_of_class, place) - 1) % 5 AS fold FROM graded),
    in_blocks AS (SELECT *, row_number() OVER (PARTITION BY severity ORDER BY fold) AS place FROM dealt)
    SELECT accident_id, severity, fold::INT AS fold FROM graded JOIN in_blocks USING (severity, place)"""
