"""DuckDB SQL equivalents of ``starcast.plans.similarity``."""

from starcast.plans.common_sql import (
    ALL_TRAIN,
    HOLDOUT,
    MERGED,
    SIMILARITIES,
    STATISTICS,
)

DOT_PRODUCTS = f"""
WITH {HOLDOUT}, {STATISTICS}, {SIMILARITIES}
SELECT item_id, neighbor_id, n_coraters, dot AS dot_product FROM dots WHERE item_id < neighbor_id
"""

SIMILARITY_WEIGHTS = f"""
WITH {HOLDOUT}, {STATISTICS}, {SIMILARITIES}
SELECT item_id, neighbor_id, n_coraters, similarity,
       coalesce(similarity * abs(similarity) ^ 1.5, 1e-6) AS weight
FROM similarities WHERE item_id < neighbor_id
"""

CORATER_PEARSON = f"""
WITH {HOLDOUT}
SELECT a.item_id, b.item_id AS neighbor_id, count(*) AS n_coraters,
       if(min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating),
          round(corr(a.rating, b.rating), 9), NULL) AS pearson
FROM train a JOIN train b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY ALL HAVING count(*) >= 2
"""

_NEAREST = f"""{STATISTICS}, {SIMILARITIES},
nearest_items AS (
    SELECT item_id,
           row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, neighbor_id)::INT
               AS neighbor_rank,
           neighbor_id, similarity, n_coraters
    FROM similarities WHERE similarity > 0 QUALIFY neighbor_rank <= 20
)"""

SIMILAR_ITEMS = f"WITH {ALL_TRAIN}, {_NEAREST} SELECT * FROM nearest_items"

_RECOMMENDED = f"""{_NEAREST},
candidates AS (
    SELECT user_id, neighbor_id AS item_id, round(sum(rating * similarity ^ 2.5), 9) AS score,
           count(*) AS n_sources
    FROM train JOIN nearest_items USING (item_id) GROUP BY user_id, neighbor_id
),
recommended AS (
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INT AS item_rank,
           item_id, score, n_sources
    FROM candidates ANTI JOIN train USING (user_id, item_id) QUALIFY item_rank <= 10
)"""

NEIGHBOR_RECOMMENDATIONS = f"WITH {ALL_TRAIN}, {_RECOMMENDED} SELECT * FROM recommended"

NEIGHBOR_RANKING_QUALITY = f"""
WITH {HOLDOUT}, {_RECOMMENDED},
liked AS (SELECT user_id, item_id, 1 AS hit FROM test SEMI JOIN train USING (user_id) WHERE rating >= 4),
users AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY ALL)
SELECT user_id, n_liked,
       coalesce(list(item_id ORDER BY item_rank) FILTER (item_rank > 0), []) AS top_items,
       count(hit)::INT AS n_hits,
       count(hit) / n_liked AS recall,
       coalesce(sum(hit / log2(item_rank + 1)), 0)
           / list_sum([1 / log2(place + 2) FOR place IN range(least(n_liked, 10))]) AS ndcg
FROM users LEFT JOIN recommended USING (user_id) LEFT JOIN liked USING (user_id, item_id)
GROUP BY user_id, n_liked
"""

SIMILARITY_AFTER_FEED = f"""
WITH {MERGED}, train AS (SELECT * FROM merged), {STATISTICS}, {SIMILARITIES}
SELECT item_id, neighbor_id, n_coraters, similarity FROM similarities WHERE item_id < neighbor_id
"""
