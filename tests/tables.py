"""Build edge-case and empty variants of the small test tables."""

import duckdb

TABLE_NAMES = (
    "accidents",
    "accident_csv_lines",
    "mixed_csv_lines",
    "accident_feed",
    "holdout_predictions",
    "holdout_probabilities",
    "fold_predictions",
    "grid_candidates",
    "scaler_ranges",
    "weather_aliases",
    "embeddings",
)

# All values below are synthetic, and most are deliberately corrupt.
EDGE_CASE_ROWS_SQL = """
    CREATE TABLE plain AS
    FROM accidents WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(temperature_f) ORDER BY accident_id LIMIT 1;

    -- One report makes up a third of the archive.
    INSERT INTO accidents SELECT plain.* REPLACE ('copy-' || range AS accident_id) FROM plain, range(500);

    INSERT INTO accidents
    SELECT plain.* REPLACE ('time-' || text AS accident_id, text AS start_time)
    FROM plain, unnest([
        '2020-03-08 02:30:00', '2020-11-01T01:30', '20200229T235959', '2019-02-29', '20190229T000000', '0000-01-01',
        '0001-01-01', '1582-10-10 12:00', '9999-12-31 23:59:59.999999999', '2019-03-17 24:00:00', '2019-03-17 08:15:60',
        '2019-03-17 08:15:00Z', ' 2019-03-17', '2019-03-17' || chr(10), '2019-3-7', '2019-03-17 08:15:00.', ''
    ]) AS times(text);

    INSERT INTO accidents
    SELECT plain.* REPLACE (
        'number-' || x AS accident_id, 'numbers' AS state, x AS distance_mi, x AS start_lat, x AS wind_speed_mph)
    FROM plain, unnest(['0.0', '-0.0', 'nan', '90', '-90.01', '1e9']::DOUBLE[]) AS numbers(x);
    INSERT INTO accidents
    SELECT * REPLACE ('infinite' AS accident_id, 'infinite' AS state, 'inf'::DOUBLE AS humidity_pct) FROM plain;

    INSERT INTO accidents
    SELECT plain.* REPLACE (
        text || '-text' AS accident_id, text AS side, text AS city, text AS state, text AS weather_condition)
    FROM plain, unnest(['', 'r', 'a.b', '`''"\\', 'é', 'e' || chr(769), 'Ａ', '\U0001f600']) AS texts(text);
    INSERT INTO accidents SELECT * REPLACE ('lone-class' AS accident_id, 9 AS severity) FROM plain;
    INSERT INTO accidents (accident_id) VALUES ('blank-1'), ('blank-2');

    INSERT INTO accident_feed
    SELECT -1 - range, TIMESTAMP '2021-03-14 02:30:00' + INTERVAL (range // 2) MINUTE,
           plain.* REPLACE (nullif(range % 5, 0) AS severity, 'S' || range % 3 AS state)
    FROM plain, range(60);
    INSERT INTO accident_feed
    SELECT -100 - row_number() OVER (ORDER BY accident_id), TIMESTAMP '2021-02-01', * REPLACE (NULL AS temperature_f)
    FROM accidents WHERE regexp_matches(accident_id, '^(time|number|blank)-');
    INSERT INTO accident_feed
    SELECT -200, TIMESTAMP '2021-01-01', * REPLACE (NULL AS temperature_f, NULL AS distance_mi)
    FROM accidents WHERE accident_id = 'number-nan';
    INSERT INTO accident_feed SELECT accident_feed.* FROM accident_feed, range(100) WHERE message_id = -7;

    INSERT INTO holdout_predictions VALUES
        (1, 'zeta', 'A-1', 2, NULL, '2021-03-14 02:30'), (1, 'Alpha', 'A-1', NULL, 2, '2021-03-14 23:59'),
        (2, 'custom', 'A-1', 2, 2, '2021-01-01'), (2, 'bagged_trees', 'A-1', 2, 2, '2021-01-01'),
        (3, 'a', 'unknown', 1, 7, '2021-01-01'), (3, 'a', 'unknown', 1, 1, '2021-01-01'),
        (3, 'a', 'unknown', -1, 1, '2021-01-01'), (3, 'b', 'unknown', 1, 1, '2021-01-02');
    INSERT INTO holdout_probabilities VALUES
        (1, 'unusable', 'A-1', 5, [0.25, 0.25, 0.25, 0.25]), (1, 'unusable', 'A-1', 1, [1, 0, 0, NULL]),
        (1, 'unusable', 'A-1', 1, [1, 0, 0, 'nan'::DOUBLE]), (1, 'unusable', 'A-1', 1, [1, 0, 0, 0, 0]),
        (1, 'one class', 'A-1', 4, [1, 0, 1, 0]), (1, 'one class', 'A-1', 4, [0.3, 0.7, 1, 1]);
    INSERT INTO embeddings (vec_id, embedding, label)
    SELECT -1 - range, [NULL, embedding[2:], embedding[2:] || [NULL], embedding[2:] || ['nan'::FLOAT]][range + 1], 0
    FROM (FROM embeddings LIMIT 1), range(4);
    INSERT INTO fold_predictions VALUES (1, 0, 'A-1', 2, 2), (2, 0, 'A-1', NULL, 2);
    INSERT INTO fold_predictions SELECT candidate_id, 5, 'A-1', 1, 4 FROM grid_candidates;
    INSERT INTO grid_candidates (candidate_id, search_id, grid_position, model_name) VALUES (2, 1, 1, 'decision_tree');

    UPDATE scaler_ranges SET data_min = NULL WHERE feature = 'start_lng';
    UPDATE scaler_ranges SET data_max = 'nan' WHERE feature = 'pressure_in';
    INSERT INTO scaler_ranges VALUES ('NO_EXIT', 5, 6);
    INSERT INTO weather_aliases VALUES ('', 'Blank'), ('é', 'r');
"""


def write_edge_case_tables(source_dir, target_dir):
    return _write(source_dir, target_dir, EDGE_CASE_ROWS_SQL)


def write_empty_tables(source_dir, target_dir):
    return _write(
        source_dir, target_dir, "".join(f"DELETE FROM {name};" for name in TABLE_NAMES)
    )


def _write(source_dir, target_dir, mutation_sql):
    with duckdb.connect() as conn:
        for name in TABLE_NAMES:
            conn.execute(f"CREATE TABLE {name} AS FROM '{source_dir}/{name}.parquet'")
        conn.execute(mutation_sql)
        for name in TABLE_NAMES:
            conn.execute(f"COPY {name} TO '{target_dir}/{name}.parquet'")
    return str(target_dir)
