"""DuckDB SQL equivalents of ``starcast.plans.profiles``."""

from starcast.plans.common_sql import HOLDOUT, STATISTICS


def _pagination_sql(group_col: str, entry_col: str, output_col: str) -> str:
    return f"""
    WITH {HOLDOUT},
    numbered AS (
        SELECT *, ((row_number() OVER (PARTITION BY {group_col} ORDER BY {entry_col}) - 1) // 1000)::INT AS page,
               count(*) OVER (PARTITION BY {group_col}) AS n_ratings
        FROM train
    )
    SELECT {group_col}, page, n_ratings, list(struct_pack({entry_col}, rating) ORDER BY {entry_col}) AS {output_col}
    FROM numbered GROUP BY ALL
    """


ITEM_PROFILES = _pagination_sql("item_id", "user_id", "raters")

USER_PROFILE_PAGES = _pagination_sql("user_id", "item_id", "history")

USER_PROFILES = f"""
WITH {HOLDOUT}
SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean,
       list(struct_pack(item_id, rating) ORDER BY item_id) AS history
FROM train GROUP BY ALL
"""

ITEM_MEANS_AND_NORMS = f"""
WITH {HOLDOUT}, {STATISTICS} SELECT item_id, item_count AS n_ratings, item_mean, norm FROM item_stats
"""

CENTERED_RATINGS = f"""
WITH {HOLDOUT}, {STATISTICS} SELECT * REPLACE (round(deviation, 12) AS deviation) FROM centered
"""
