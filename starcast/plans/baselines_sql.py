"""DuckDB reference queries for ``starcast.plans.baselines``."""

from starcast.plans.common_sql import ENRICHED_TEST, HOLDOUT, STATISTICS

_CLASSIFIED = f"""{HOLDOUT}, {STATISTICS}, {ENRICHED_TEST},
classified AS (
    SELECT *, CASE WHEN user_mean IS NULL AND item_mean IS NULL THEN 'cold_both'
                   WHEN user_mean IS NULL THEN 'cold_user'
                   WHEN item_mean IS NULL THEN 'cold_item' ELSE 'warm' END AS status
    FROM described
)"""

COLD_START_STATUS = f"WITH {_CLASSIFIED} SELECT user_id, item_id, status, user_mean, item_mean FROM classified"

COLD_START_COVERAGE = f"""
WITH {_CLASSIFIED}
SELECT status, count(user_id) AS n_pairs,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM (VALUES ('warm'), ('cold_user'), ('cold_item'), ('cold_both')) statuses(status)
LEFT JOIN classified USING (status) GROUP BY ALL
"""

COLD_START_PREDICTIONS = f"""
WITH {_CLASSIFIED}
SELECT user_id, item_id, mean_prediction AS prediction, mean_source AS source
FROM classified WHERE status <> 'warm'
"""

LEGACY_FALLBACK = f"""
WITH {_CLASSIFIED}
SELECT user_id, item_id, rating,
       if(item_mean IS NULL, avg(rating) OVER (PARTITION BY user_id), 2.5) AS coded_prediction,
       mean_prediction AS documented_prediction
FROM classified WHERE status <> 'warm'
"""

BASELINE_ERRORS = f"""
WITH {_CLASSIFIED},
predictions AS (
    SELECT 'constant' AS predictor, rating, 2.5::DOUBLE AS prediction FROM described
    UNION ALL SELECT 'global_mean', rating, coalesce((SELECT avg(rating) FROM train), 2.5) FROM described
    UNION ALL SELECT 'item_mean', rating, mean_prediction FROM described
    UNION ALL SELECT 'user_mean', rating, coalesce(user_mean, item_mean, 2.5) FROM described
)
SELECT predictor, count(rating) AS n_pairs, avg((prediction - rating) ^ 2) AS mse, sqrt(mse) AS rmse
FROM (VALUES ('constant'), ('global_mean'), ('item_mean'), ('user_mean')) predictors(predictor)
LEFT JOIN predictions USING (predictor) GROUP BY predictor
"""

SORTED_PREDICTIONS = f"""
WITH {_CLASSIFIED}
SELECT user_id, item_id, row_number() OVER (ORDER BY user_id, item_id) AS row_no,
       mean_prediction AS prediction
FROM described
"""

MONTHLY_BACKTEST = """
WITH firsts AS (
    SELECT user_id, item_id, rating, date_trunc('month', rated_at)::DATE AS month_start
    FROM ratings WHERE rating BETWEEN 0 AND 5 AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at, rating DESC) = 1
),
replayed AS (
    SELECT *,
        avg(rating) OVER (PARTITION BY user_id ORDER BY month_start
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS user_mean,
        avg(rating) OVER (PARTITION BY item_id ORDER BY month_start
                          RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS item_mean
    FROM firsts
)
SELECT month_start, count(*) AS n_pairs, count(*) - count(user_mean) AS n_cold_user,
       count(*) - count(item_mean) AS n_cold_item,
       sqrt(avg((coalesce(item_mean, user_mean, 2.5) - rating) ^ 2)) AS rmse
FROM replayed GROUP BY ALL
"""

_OFFSET_ITERATIONS = ",".join(f"""
    items_{n} AS MATERIALIZED (
        SELECT item_id, sum(residual - shift) / (count(*) + 5) AS shift
        FROM residuals JOIN users_{n - 1} USING (user_id) GROUP BY item_id
    ),
    users_{n} AS MATERIALIZED (
        SELECT user_id, sum(residual - shift) / (count(*) + 5) AS shift
        FROM residuals JOIN items_{n} USING (item_id) GROUP BY user_id
    )""" for n in range(1, 11))

BIAS_PREDICTIONS = f"""
WITH {HOLDOUT},
overall AS (SELECT coalesce(avg(rating), 2.5) AS mean FROM train),
residuals AS (SELECT user_id, item_id, rating - (SELECT mean FROM overall) AS residual FROM train),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM train), {_OFFSET_ITERATIONS}
SELECT user_id, item_id, rating,
       (SELECT mean FROM overall) + coalesce(u.shift, 0) + coalesce(i.shift, 0) AS prediction
FROM test LEFT JOIN users_10 u USING (user_id) LEFT JOIN items_10 i USING (item_id)
"""
