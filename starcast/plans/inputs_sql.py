"""DuckDB reference queries for ``starcast.plans.inputs``."""

from starcast.plans.common_sql import HOLDOUT, MERGED, VALID_RATINGS, parsed_lines_sql

BAD_LINES = f"""
WITH lines AS (
    SELECT 'rating_lines' AS source_table, * FROM ({parsed_lines_sql("rating_lines", 3)})
    UNION ALL SELECT 'test_pair_lines', * FROM ({parsed_lines_sql("test_pair_lines", 2)})
)
SELECT source_table, line_no, file_name, line, status AS reason FROM lines
WHERE status NOT IN ('loaded', 'skipped')
"""

INPUT_AUDIT = f"""
WITH {VALID_RATINGS}
SELECT 'rating_rows' AS check_name, count(*) AS n FROM ratings
UNION ALL SELECT 'null_ratings', count(*) FROM ratings WHERE rating IS NULL
UNION ALL SELECT 'off_scale_ratings', count(*) FILTER (isnan(rating) OR rating < 0 OR rating > 5) FROM ratings
UNION ALL SELECT 'repeated_pairs', count(*)
    FROM (SELECT 1 FROM ratings GROUP BY user_id, item_id HAVING count(*) > 1)
UNION ALL SELECT 'conflicting_pairs', count(*) FROM (
    SELECT 1 FROM ratings WHERE rating BETWEEN 0 AND 5
    GROUP BY user_id, item_id HAVING count(DISTINCT rating) > 1)
UNION ALL SELECT 'test_rows', count(*) FROM test_pairs
UNION ALL SELECT 'repeated_test_pairs', count(*)
    FROM (SELECT 1 FROM test_pairs GROUP BY user_id, item_id HAVING count(*) > 1)
UNION ALL SELECT 'unrated_test_pairs', count(*)
    FROM (SELECT DISTINCT * FROM test_pairs) ANTI JOIN usable USING (user_id, item_id)
"""

DEDUPED_RATINGS = """
SELECT user_id, item_id, max(rating) AS rating, count(*) AS n_rows
FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY ALL
"""

LATEST_PAIRS = """
SELECT user_id, item_id, min(rated_at) AS first_rated_at
FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY user_id, item_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY first_rated_at NULLS FIRST, item_id)
    > count(*) OVER (PARTITION BY user_id) - count(*) OVER (PARTITION BY user_id) // 5
"""

HOLDOUT_SPLIT = f"WITH {HOLDOUT} SELECT *, 'train' AS subset FROM train UNION ALL SELECT *, 'test' FROM test"

MERGED_RATINGS = f"WITH {MERGED} SELECT * FROM merged"
