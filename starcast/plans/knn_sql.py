"""DuckDB reference queries for ``starcast.plans.knn``."""

from starcast.plans.common_sql import (
    ALL_TRAIN,
    ENRICHED_TEST,
    HOLDOUT,
    SIMILARITIES,
    STATISTICS,
)


def knn_prediction_ctes(ks: str = "[20]", rhos: str = "[2.5]") -> str:
    """Build the CTEs that compute ``predictions`` from ``train`` and ``test``, whose pairs must be distinct."""
    return f"""{STATISTICS}, {ENRICHED_TEST}, {SIMILARITIES},
    candidates AS (
        SELECT t.user_id, t.item_id, h.item_id AS neighbor_id, h.rating AS neighbor_rating,
               if(t.norm = 0 OR n.norm = 0, NULL, coalesce(s.similarity, 0)) AS similarity,
               unnest({rhos})::DOUBLE AS rho
        FROM described t
        JOIN train h ON h.user_id = t.user_id AND h.item_id <> t.item_id
        JOIN item_stats n ON n.item_id = h.item_id
        LEFT JOIN similarities s ON s.item_id = t.item_id AND s.neighbor_id = h.item_id
        WHERE t.item_mean IS NOT NULL
    ),
    ranked AS (
        SELECT *, coalesce(similarity * abs(similarity) ^ (rho - 1), 1e-6) AS weight,
               row_number() OVER (PARTITION BY user_id, item_id, rho ORDER BY weight DESC, neighbor_id)::INT
                   AS neighbor_rank
        FROM candidates
    ),
    averages AS (
        SELECT user_id, item_id, k, rho, count(*) FILTER (weight < 0)::INT AS n_negative,
               round(sum(neighbor_rating * weight) / nullif(sum(abs(weight)), 0), 9) AS raw_prediction
        FROM (SELECT *, unnest({ks}) AS k FROM ranked) WHERE neighbor_rank <= k GROUP BY ALL
    ),
    predictions AS (
        SELECT *, if(raw_prediction BETWEEN 0 AND 5, raw_prediction, mean_prediction) AS prediction,
               CASE WHEN n_negative IS NULL THEN mean_source
                    WHEN raw_prediction IS NULL THEN 'zero_weight'
                    WHEN raw_prediction BETWEEN 0 AND 5 THEN 'knn' ELSE 'out_of_range' END AS source
        FROM (SELECT *, unnest({ks}) AS k FROM (SELECT *, unnest({rhos})::DOUBLE AS rho FROM described))
        LEFT JOIN averages USING (user_id, item_id, k, rho)
    )"""


_HOLDOUT_CTES = f"{HOLDOUT}, {knn_prediction_ctes()}"

HOLDOUT_PREDICTIONS = f"WITH {_HOLDOUT_CTES} SELECT user_id, item_id, rating, prediction, source FROM predictions"

ERROR_HISTOGRAM = f"""
WITH {_HOLDOUT_CTES},
errors AS (SELECT abs(prediction - rating) AS gap, least(floor(round(gap, 9)), 4) AS bucket FROM predictions)
SELECT buckets.bucket, label, count(gap) AS n_pairs, (SELECT sqrt(avg(gap * gap)) FROM errors) AS rmse
FROM (VALUES (0, '>=0 and <1'), (1, '>=1 and <2'), (2, '>=2 and <3'), (3, '>=3 and <4'), (4, '>=4'))
    buckets(bucket, label)
LEFT JOIN errors ON errors.bucket = buckets.bucket GROUP BY buckets.bucket, label
"""

CHOSEN_NEIGHBORS = f"""
WITH {_HOLDOUT_CTES}
SELECT user_id, item_id, neighbor_rank, neighbor_id, weight, neighbor_rating
FROM ranked WHERE neighbor_rank <= 20
"""

OUTLIER_PREDICTIONS = f"""
WITH {_HOLDOUT_CTES}
SELECT user_id, item_id, source AS reason, raw_prediction, n_negative, prediction
FROM predictions WHERE source IN ('out_of_range', 'zero_weight')
"""

ERROR_BY_SEGMENT = f"""
WITH {_HOLDOUT_CTES}
SELECT coalesce(length(user_count::VARCHAR), 0)::INT AS user_band,
       coalesce(length(item_count::VARCHAR), 0)::INT AS item_band,
       count(*) AS n_pairs, sqrt(avg((prediction - rating) ^ 2)) AS rmse
FROM predictions GROUP BY ALL
"""

PARAMETER_SWEEP = f"""
WITH {HOLDOUT}, {knn_prediction_ctes("[5, 10, 20, 40]", "[1, 1.5, 2.5]")}
SELECT k, rho, count(rating) AS n_pairs, sqrt(avg((prediction - rating) ^ 2)) AS rmse
FROM (SELECT k, unnest([1, 1.5, 2.5])::DOUBLE AS rho FROM (SELECT unnest([5, 10, 20, 40]) AS k))
LEFT JOIN predictions USING (k, rho) GROUP BY ALL
"""

REQUESTED_PAIR_PREDICTIONS = f"""
WITH {ALL_TRAIN},
test AS (SELECT DISTINCT user_id, item_id FROM score_requests WHERE user_id IS NOT NULL), {knn_prediction_ctes()}
SELECT user_id, item_id, prediction, source FROM predictions
"""
