"""Find candidate neighbors that share only heavy raters, without self-joining those users' ratings.

A posting list (``shelf``) holds the items that one heavy rater rated above their means, or those rated below.
An item's weight (``strength``) is its absolute normalized deviation. Only shared posting lists increase a
similarity, so an item whose weights sum to ``total`` can reach a similarity threshold ``floor`` only with
items that have a weight of at least floor / total in one of its posting lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, greatest, least

from starcast.operators.joins import lookup, tiled_join
from starcast.operators.ordering import number_rows, top_k
from starcast.schema import ITEM_PAIR_KEY
from starcast.sources.storage import materialize

# Similarities are ranked after rounding, so a sum just below a threshold can still tie with it.
ROUNDING_TOLERANCE = 1e-11

# A 128-bit hash of an item's postings. Items with the same signature are equivalent across all heavy raters.
SIGNATURE_EXPRS = {
    "high": "bit_xor(xxhash64(shelf, strength))",
    "low": "bit_xor(xxhash64(strength, shelf))",
}


def _build_postings(heavy_ratings: DataFrame) -> DataFrame:
    posting_key = "xxhash64(unit > 0, user_id) AS shelf"
    return heavy_ratings.filter("unit != 0").selectExpr(
        "item_id", posting_key, "abs(unit) AS strength"
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("item_id != neighbor_id")
        .select(least(*ITEM_PAIR_KEY), greatest(*ITEM_PAIR_KEY))
        .toDF(*ITEM_PAIR_KEY)
    )


def _threshold_join(probes: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    """Join each probe to the ``neighbor_id`` of every entry with the same key and ``value >= bound``.

    A key's entries are sorted into at most 63 pages that double in size, and a probe joins only the pages that
    contain a match. It therefore scans at most about twice as many entries as it matches.
    """
    ranked = number_rows(entries, [key], [desc("value"), "neighbor_id"])
    paged = materialize(
        ranked.select(
            *entries.columns, F.expr(f"xxhash64({key}, floor(log2(position))) AS page")
        )
    )
    page_maxima = paged.groupBy(key, "page").agg(F.max("value").alias("top"))
    page_index = materialize(
        page_maxima.groupBy(key).agg(F.expr("collect_list(struct(page, top)) AS pages"))
    )
    page_expr = F.expr("explode(filter(pages, entry -> entry.top >= bound).page)")
    page_probes = materialize(
        lookup(materialize(probes), page_index, key)
        .withColumn("page", page_expr)
        .drop(key, "pages")
    )
    return tiled_join(page_probes, paged.drop(key), "page").filter("value >= bound")


def find_seed_pairs(heavy_ratings: DataFrame, k: int) -> DataFrame:
    """Pair each item with the top ``k + 1`` items of each of its posting lists to seed a high pruning threshold."""
    postings = _build_postings(heavy_ratings)
    top_postings = top_k(
        postings, ["shelf"], [desc("strength"), "item_id"], k + 1, "place"
    )
    top_items = materialize(
        top_postings.groupBy("shelf").agg(collect_list("item_id").alias("leaders"))
    )
    return _canonicalize_pairs(
        lookup(postings, top_items, "shelf").selectExpr(
            "item_id", "explode(leaders) AS neighbor_id"
        )
    )


def find_candidate_pairs(
    heavy_ratings: DataFrame, thresholds: DataFrame, degrees: DataFrame, k: int
) -> DataFrame:
    """Return distinct candidates, including every pair in either item's top ``k`` that has only heavy co-raters.

    ``thresholds`` gives a lower bound on each item's ``k``-th highest similarity, and ``degrees`` its ``count``
    of pairs with a regular co-rater. Apart from those pairs, items with the same signature tie, so only the
    lowest ids among them can rank in the top ``k``.
    """
    postings = _build_postings(heavy_ratings)
    signature = [F.expr(f"{expr} AS {name}") for name, expr in SIGNATURE_EXPRS.items()]
    items = materialize(
        postings.groupBy("item_id").agg(F.sum("strength").alias("total"), *signature)
    )
    representatives = materialize(
        items.groupBy(*SIGNATURE_EXPRS).agg(F.min("item_id").alias("first_id"))
    )
    bounds = items.join(thresholds, "item_id", "left").join(degrees, "item_id", "left")
    bounds = bounds.selectExpr(
        "item_id",
        f"(coalesce(floor, 0) - {ROUNDING_TOLERANCE}) / total AS bound",
        f"coalesce(count, 0) + {k + 1} AS n_twins",
    )
    representative_postings = lookup(
        postings,
        representatives.selectExpr("first_id AS item_id"),
        "item_id",
        "left_semi",
    )
    matches = _threshold_join(
        lookup(postings.drop("strength"), materialize(bounds), "item_id"),
        representative_postings.selectExpr(
            "shelf", "item_id AS neighbor_id", "strength AS value"
        ),
        "shelf",
    )
    equivalent_items = number_rows(
        lookup(items, representatives, list(SIGNATURE_EXPRS)), ["first_id"], ["item_id"]
    )
    pairs = _threshold_join(
        matches.selectExpr(
            "item_id", "neighbor_id AS first_id", "-n_twins AS bound"
        ).distinct(),
        equivalent_items.selectExpr(
            "first_id", "item_id AS neighbor_id", "-position AS value"
        ),
        "first_id",
    )
    return _canonicalize_pairs(pairs).distinct()
