"""Item-item similarity, as full tables and as a model that can be queried for any item pair."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, least, lit

from starcast.functions.numeric import (
    RATING_DECIMALS,
    apply_case_amplification,
    round_and_clip_correlation,
)
from starcast.operators.coldstart import MeanModel
from starcast.operators.coraters import (
    symmetrize_pairs,
    join_co_ratings,
    sum_products,
    normalize_ratings,
)
from starcast.operators.heavy_neighbors import find_seed_pairs, find_candidate_pairs
from starcast.operators.heavy_raters import split_heavy_raters, terms_on
from starcast.operators.histories import ShardedHistories
from starcast.operators.joins import (
    LookupJoin,
    lookup,
    prefilter_by_keys,
    size_in_bytes,
    tiled_join,
)
from starcast.operators.ordering import top_k
from starcast.operators.statistics import item_statistics, user_statistics
from starcast.schema import ITEM_PAIR_KEY, USER_ITEM_KEY
from starcast.sources.storage import Folder, materialize

# Case amplification exponent, and the fallback weight when similarity is undefined because an item has zero norm.
RHO = 2.5
ZERO_NORM_WEIGHT = 0.000001

# When targets are below this fraction of the training set size, prefiltering to the required item pairs is cheaper.
FEW_TARGETS = 0.02


def weight(
    rho: Column | float = RHO, zero_norm_weight: float = ZERO_NORM_WEIGHT
) -> Column:
    """Return a neighbor's weight: the case-amplified ``similarity`` column, or ``zero_norm_weight`` if null."""
    return coalesce(
        apply_case_amplification(col("similarity"), rho), lit(zero_norm_weight)
    )


def has_few_targets(targets: DataFrame, train: DataFrame) -> bool:
    return size_in_bytes(targets) < FEW_TARGETS * size_in_bytes(train)


def _get_required_pairs(requests: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the distinct pairs of a requested item and an item rated by the same user, lower id first."""
    histories = prefilter_by_keys(ratings, requests.select("user_id")).selectExpr(
        "user_id", "item_id AS neighbor_id"
    )
    joined = tiled_join(requests.select(USER_ITEM_KEY), histories, "user_id")
    return materialize(
        joined.select(least(*ITEM_PAIR_KEY), greatest(*ITEM_PAIR_KEY))
        .toDF(*ITEM_PAIR_KEY)
        .distinct()
    )


def _as_similarity(dot_products: DataFrame) -> DataFrame:
    return dot_products.select(
        *ITEM_PAIR_KEY,
        "n_coraters",
        round_and_clip_correlation(col("dot")).alias("similarity"),
    )


def deviation_products(ratings: DataFrame) -> DataFrame:
    """Compute ``n_coraters`` and the ``dot_product`` of mean-centered ratings for every co-rated item pair."""
    with_stats = lookup(ratings, materialize(item_statistics(ratings)), "item_id")
    deviations = materialize(
        with_stats.selectExpr("user_id", "item_id", "rating - item_mean AS deviation")
    )
    return sum_products(
        join_co_ratings(deviations, ["deviation"]), "deviation"
    ).withColumnRenamed("dot", "dot_product")


def similarity_table(ratings: DataFrame) -> DataFrame:
    """Compute ``n_coraters`` and ``similarity`` (null if either item has zero norm) for every co-rated item pair."""
    normalized = materialize(
        normalize_ratings(ratings, materialize(item_statistics(ratings)))
    )
    return _as_similarity(sum_products(join_co_ratings(normalized, ["unit"])))


def _top_k_neighbors(dot_products: DataFrame, k: int) -> DataFrame:
    pairs = symmetrize_pairs(_as_similarity(dot_products).filter("similarity > 0"))
    return top_k(
        pairs, ["item_id"], [desc("similarity"), "neighbor_id"], k, "neighbor_rank"
    )


def _compute_candidate_sums(links: DataFrame, heavy: DataFrame, k: int) -> DataFrame:
    """Add heavy raters' terms to the regular raters' sums for every pair that could be in an item's top ``k``."""
    pairs = materialize(
        links.select(ITEM_PAIR_KEY).union(find_seed_pairs(heavy, k)).distinct()
    )
    partials = links.union(
        terms_on(pairs, heavy, "unit").selectExpr(
            *ITEM_PAIR_KEY, "1L", "unit * neighbor_unit"
        )
    )
    sums = materialize(
        partials.groupBy(ITEM_PAIR_KEY).agg(
            *[F.sum(name).alias(name) for name in ("n_coraters", "dot")]
        )
    )
    thresholds = (
        _top_k_neighbors(sums, k)
        .filter(f"neighbor_rank = {k}")
        .selectExpr("item_id", "similarity AS floor")
    )
    degrees = symmetrize_pairs(links).groupBy("item_id").count()
    extra_pairs = materialize(
        find_candidate_pairs(heavy, thresholds, degrees, k).join(
            pairs, ITEM_PAIR_KEY, "left_anti"
        )
    )
    return sums.union(sum_products(terms_on(extra_pairs, heavy, "unit")))


def nearest_items(ratings: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` neighbors with positive similarity, ranked by ``neighbor_rank``.

    After aggregating pairs, each task emits only its local top ``k`` per item. Heavy raters who would dominate the cost
    skip the self-join: their terms are added to the other users' pairs, and to pairs that an upper bound cannot prune.
    The result is exact. Ties are broken by the lower id.
    """
    item_stats = materialize(item_statistics(ratings))
    if ShardedHistories.suit(ratings, user_statistics(ratings), item_stats):
        return ShardedHistories.pack(ratings, item_stats).nearest(k)
    normalized = materialize(normalize_ratings(ratings, item_stats).dropna())
    user_stats = materialize(user_statistics(normalized))
    regular, heavy = split_heavy_raters(normalized, user_stats)
    dot_products = sum_products(join_co_ratings(regular, ["unit"], users=user_stats))
    neighbors = _top_k_neighbors(
        (
            dot_products
            if heavy is None
            else _compute_candidate_sums(materialize(dot_products), heavy, k)
        ),
        k,
    )
    return neighbors.select(
        "item_id", "neighbor_rank", "neighbor_id", "similarity", "n_coraters"
    )


@dataclass(frozen=True)
class ItemSimilarity:
    """Similarity model for items with nonzero norm.

    ``ratings`` holds the regular raters' output of ``normalize_ratings``, and ``links`` their ``dot`` products per
    item pair. ``heavy`` holds the normalized ratings of any heavy raters, whose terms are added on demand.
    """

    ratings: DataFrame
    links: DataFrame
    heavy: DataFrame | None

    @classmethod
    def fit(
        cls, train: DataFrame, means: MeanModel, targets: DataFrame | None = None
    ) -> ItemSimilarity:
        """Fit the model. Given materialized (user, item) ``targets``, compute only what their predictions may need."""
        if targets is None:
            normalized = materialize(normalize_ratings(train, means.items))
        else:
            target_items = targets.selectExpr("item_id", "true AS wanted").distinct()
            item_stats = materialize(
                means.items.join(target_items, "item_id", "left").fillna(
                    False, "wanted"
                )
            )
            normalized = materialize(normalize_ratings(train, item_stats, "wanted"))
        regular, heavy = split_heavy_raters(normalized, means.users)
        terms = join_co_ratings(
            regular.dropna(),
            ["unit"],
            None if targets is None else "wanted",
            means.users,
        )
        if targets is not None and has_few_targets(targets, train):
            terms = prefilter_by_keys(
                terms, _get_required_pairs(targets, normalized.dropna())
            )
        return cls(regular, materialize(sum_products(terms).drop("n_coraters")), heavy)

    @classmethod
    def load(cls, folder: Folder) -> ItemSimilarity:
        heavy = folder.read("heavy_ratings")
        return cls(
            folder.read("unit_ratings"),
            folder.read("links"),
            None if heavy.isEmpty() else heavy,
        )

    def save(self, folder: Folder) -> None:
        heavy = self.ratings.limit(0) if self.heavy is None else self.heavy
        folder.write_all(
            unit_ratings=self.ratings, links=self.links, heavy_ratings=heavy
        )

    def _with_heavy_terms(self, pairs: DataFrame) -> DataFrame:
        """Return the full ``dot`` product, including heavy raters' terms, for each given pair that has a co-rater."""
        heavy_terms = terms_on(pairs, self.heavy.dropna(), "unit").selectExpr(
            *ITEM_PAIR_KEY, "unit * neighbor_unit AS dot"
        )
        partials = self.links.join(pairs, ITEM_PAIR_KEY, "left_semi").union(heavy_terms)
        return materialize(
            partials.groupBy(ITEM_PAIR_KEY).agg(F.sum("dot").alias("dot"))
        )

    def between(self, df: DataFrame) -> DataFrame:
        """Add a ``similarity`` column to (user, item, neighbor) rows. Pairs with no co-rater get 0.

        To handle skew, each item pair is spread across tasks according to its row count in ``df``.
        """
        join_key = ["low_id", "high_id"]
        keyed = df.withColumns(
            {"low_id": least(*ITEM_PAIR_KEY), "high_id": greatest(*ITEM_PAIR_KEY)}
        )
        if self.heavy is None:
            dot_products = self.links.toDF(*join_key, "dot")
            plan = LookupJoin.prepare(
                keyed, dot_products, join_key, sample_by="user_id"
            )
        else:
            key_counts = materialize(keyed.groupBy(join_key).count())
            dot_products = self._with_heavy_terms(
                key_counts.select(join_key).toDF(*ITEM_PAIR_KEY)
            ).toDF(*join_key, "dot")
            plan = LookupJoin.from_counts(key_counts, dot_products, join_key)
        similarity = round_and_clip_correlation(coalesce("dot", lit(0.0))).alias(
            "similarity"
        )
        return plan.join(keyed, dot_products).select(*df.columns, similarity)


def _drop_single_rater_items(ratings: DataFrame) -> DataFrame:
    """Drop items with a single rater, since they cannot form a pair with two co-raters."""
    multi_rater_items = materialize(
        ratings.groupBy("item_id").count().filter("count > 1").select("item_id")
    )
    return materialize(lookup(ratings, multi_rater_items, "item_id", "left_semi"))


def pearson_table(ratings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation over co-raters only, for every item pair with at least two co-raters.

    The correlation is null if either item's ratings have zero variance among those raters.
    """
    ratings = _drop_single_rater_items(ratings)
    user_stats = materialize(user_statistics(ratings))
    regular, heavy = split_heavy_raters(ratings, user_stats)
    terms = join_co_ratings(regular, ["rating"], users=user_stats)
    if heavy is not None:
        # A pair with no regular co-rater needs two heavy ones, so self-join only items with multiple heavy raters.
        regular_pairs = materialize(terms.select(ITEM_PAIR_KEY).distinct())
        heavy_only_terms = join_co_ratings(
            _drop_single_rater_items(heavy), ["rating"]
        ).join(regular_pairs, ITEM_PAIR_KEY, "left_anti")
        terms = terms.unionByName(terms_on(regular_pairs, heavy, "rating")).unionByName(
            heavy_only_terms
        )
    moments = terms.groupBy(ITEM_PAIR_KEY).agg(
        expr("count(*) AS n_coraters"),
        expr("covar_pop(rating, neighbor_rating) AS covariance"),
        expr("stddev_pop(rating) * stddev_pop(neighbor_rating) AS spreads"),
        expr(
            "min(rating) < max(rating) AND min(neighbor_rating) < max(neighbor_rating) AS varied"
        ),
    )
    pearson = round_and_clip_correlation(
        expr("if(varied, try_divide(covariance, spreads), NULL)"), RATING_DECIMALS
    )
    return moments.filter("n_coraters >= 2").select(
        *ITEM_PAIR_KEY, "n_coraters", pearson.alias("pearson")
    )
