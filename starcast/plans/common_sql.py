"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

VALID_RATINGS = """usable AS (
    SELECT user_id, item_id, max(rating) AS rating FROM ratings WHERE rating BETWEEN 0 AND 5 GROUP BY ALL
)"""

# Defines ``train`` as all valid ratings.
ALL_TRAIN = f"{VALID_RATINGS}, train AS (SELECT * FROM usable)"

# Defines ``train`` and ``test``.
HOLDOUT = f"""{VALID_RATINGS},
train AS (SELECT * FROM usable ANTI JOIN test_pairs USING (user_id, item_id)),
test AS (SELECT * FROM usable SEMI JOIN test_pairs USING (user_id, item_id))"""

# Depends on ``train``.
STATISTICS = """user_stats AS (
    SELECT user_id, count(*) AS user_count, avg(rating) AS user_mean FROM train GROUP BY ALL
),
centered AS (
    SELECT *, avg(rating) OVER (PARTITION BY item_id) AS item_mean, rating - item_mean AS deviation FROM train
),
item_stats AS (
    SELECT item_id, count(*) AS item_count, avg(rating) AS item_mean,
           if(min(rating) = max(rating), 0, sqrt(sum(deviation * deviation))) AS norm
    FROM centered GROUP BY ALL
)"""

# Depends on ``test`` and the ``STATISTICS`` CTEs.
ENRICHED_TEST = """described AS (
    SELECT *, coalesce(item_mean, user_mean, 2.5) AS mean_prediction,
           CASE WHEN item_mean IS NOT NULL THEN 'item_mean'
                WHEN user_mean IS NOT NULL THEN 'user_mean' ELSE 'default' END AS mean_source
    FROM test LEFT JOIN user_stats USING (user_id) LEFT JOIN item_stats USING (item_id)
)"""

# Depends on the ``STATISTICS`` CTEs. Contains each item pair in both directions.
SIMILARITIES = """dots AS (
    SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_coraters, sum(a.deviation * b.deviation) AS dot
    FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL
),
similarities AS (
    SELECT d.*, round(dot / nullif(a.norm * b.norm, 0), 12) AS similarity
    FROM dots d JOIN item_stats a ON a.item_id = d.item_id JOIN item_stats b ON b.item_id = d.neighbor_id
)"""

LAST_EVENTS = """last_events AS (
    SELECT user_id, item_id, rating, event_id, rated_at FROM rating_events
    WHERE rating IS NULL OR rating BETWEEN 0 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, event_id DESC) = 1
)"""

# Defines ``merged``: the ratings after applying the change feed.
MERGED = f"""{VALID_RATINGS}, {LAST_EVENTS},
merged AS (
    SELECT *, NULL::BIGINT AS event_id FROM usable ANTI JOIN last_events USING (user_id, item_id)
    UNION ALL SELECT user_id, item_id, rating, event_id FROM last_events WHERE rating IS NOT NULL
)"""


def parsed_lines_sql(table: str, n_fields: int, partition_clause: str = "") -> str:
    """Build a query that parses a table's raw lines into typed fields and a parse ``status``."""
    return rf"""
    SELECT *, string_split(line, ',') AS parts,
        if(regexp_full_match(parts[1], ' *[+-]?[0-9]+ *'), try_cast(parts[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(parts[2], ' *[+-]?[0-9]+ *'), try_cast(parts[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(parts[3], ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           try_cast(parts[3] AS DOUBLE), NULL) AS rating,
        CASE WHEN trim(line, ' ') = '' OR line = header THEN 'skipped'
             WHEN len(parts) < {n_fields} THEN 'too_few_fields'
             WHEN user_id IS NULL THEN 'bad_user_id'
             WHEN item_id IS NULL THEN 'bad_item_id'
             WHEN {n_fields} = 3 AND NOT coalesce(isfinite(rating), false) THEN 'bad_rating'
             ELSE 'loaded' END AS status
    FROM (SELECT *, first(line) OVER ({partition_clause} ORDER BY line_no) AS header FROM {table})"""
