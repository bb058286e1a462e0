"""DuckDB SQL equivalents of the final tables produced by ``starcast.plans.streams``."""

from starcast.plans.common_sql import ALL_TRAIN, LAST_EVENTS, MERGED, VALID_RATINGS
from starcast.plans.knn_sql import knn_prediction_ctes

_RATED_EVENTS = (
    "rated AS (SELECT DISTINCT * FROM rating_events WHERE rating BETWEEN 0 AND 5)"
)

CURRENT_RATINGS = (
    f"WITH {LAST_EVENTS} SELECT * FROM last_events WHERE rating IS NOT NULL"
)

FALLBACK_MEANS = f"""
WITH {MERGED}
SELECT 'user' AS side, user_id AS id, count(*) AS n_ratings, avg(rating) AS mean_rating
FROM merged GROUP BY user_id
UNION ALL SELECT 'item', item_id, count(*), avg(rating) FROM merged GROUP BY item_id
"""

DAILY_ITEM_RATINGS = f"""
WITH {VALID_RATINGS}, {_RATED_EVENTS}
SELECT rated_at::DATE AS rated_on, item_id, count(*) AS n_events, avg(rating) AS mean_rating, stored_mean
FROM rated LEFT JOIN (SELECT item_id, avg(rating) AS stored_mean FROM usable GROUP BY ALL) USING (item_id)
GROUP BY ALL
"""

COLD_START_EXITS = f"""
WITH {VALID_RATINGS}, {_RATED_EVENTS},
cold AS (
    SELECT 'user' AS side, user_id AS id, event_id, rated_at FROM rated ANTI JOIN usable USING (user_id)
    UNION ALL SELECT 'item', item_id, event_id, rated_at FROM rated ANTI JOIN usable USING (item_id)
)
SELECT side, id, first(event_id ORDER BY rated_at, event_id) AS first_event_id, min(rated_at) AS warm_at,
       count(*) AS n_events
FROM cold GROUP BY ALL
"""

KNN_RESPONSES = f"""
WITH {ALL_TRAIN}, test AS (SELECT DISTINCT user_id, item_id FROM score_requests), {knn_prediction_ctes()}
SELECT request_id, r.user_id, r.item_id, prediction, source
FROM score_requests r JOIN predictions p ON p.user_id IS NOT DISTINCT FROM r.user_id AND p.item_id = r.item_id
"""

DAILY_ERRORS = f"""
WITH {ALL_TRAIN}, {_RATED_EVENTS}, test AS (SELECT DISTINCT user_id, item_id FROM rated), {knn_prediction_ctes()}
SELECT rated_at::DATE AS rated_on, count(*) AS n_events, sqrt(avg((prediction - rating) ^ 2)) AS rmse
FROM rated JOIN predictions USING (user_id, item_id) GROUP BY ALL
"""

REQUEST_FEEDBACK = f"""
WITH {_RATED_EVENTS}
SELECT request_id, user_id, item_id, event_id, rating,
       (epoch_us(rated_at) - epoch_us(requested_at)) // 1000000 AS delay_seconds
FROM score_requests JOIN rated USING (user_id, item_id)
WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOUR
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rated_at, event_id) = 1
"""
