"""Sample a corpus to match target token shares across several attributes, such as source, language and topic.

Token counts are aggregated per cell (combination of attribute values) and raked to the targets by iterative
proportional fitting (Deming and Stephan, 1940), giving one factor per value. A document's sampling probability is
the product of its factors, capped at 1. Factors are inlined in a filter at low cardinality and joined otherwise.

A profile is a DataFrame with one row per document, one column per attribute, and ``n_tokens``. Targets map each
attribute's values, as strings, to their shares. The ``None`` key covers null and all unlisted values.
If the values do not fit in driver memory, a two-column DataFrame of (value, number) replaces the mapping.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    create_map,
    desc,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from starcast.llm.kernels.keywords import extract_keywords
from starcast.llm.rows import doc_id, uniform, text_or_empty
from starcast.operators.joins import LookupJoin, lookup
from starcast.sources.storage import materialize, new_folder

Shares = Mapping[str | None, float] | DataFrame

# Maximum number of values or cells to collect to the driver. Larger inputs stay in DataFrames.
GATHERED_ROWS = 250_000

# Maximum number of values to inline in a map literal. Larger lookups use a join.
MAX_INLINE_VALUES = 256

# Keeps the factors finite when a target cannot be reached.
MAX_LOG_FACTOR = 50.0


def keyword_topic(text: Column, n_topics: int, min_bytes: int = 5) -> Column:
    """Derive a topic label for unlabeled corpora by hashing each text's most frequent long word."""
    keyword_udf = arrow_udf(lambda texts: extract_keywords(texts, min_bytes), "binary")
    topic_id = pmod(
        xxhash64(keyword_udf(coalesce(text, lit("")).cast("binary"))), lit(n_topics)
    )
    return concat(lit("topic"), topic_id)


def draw(seed: int = 0) -> Column:
    """Hash the seed, ID and text to a value in [0, 1), so duplicate rows are kept or dropped together."""
    return uniform(lit(seed), doc_id(), text_or_empty())


def _sum_tokens() -> Column:
    return F.sum(greatest(col("n_tokens").cast("long"), lit(0))).alias("n_tokens")


def _to_lookup_table(spark: SparkSession, numbers: Shares) -> DataFrame:
    if isinstance(numbers, Mapping):
        columns = [
            pa.array(list(numbers), pa.string()),
            pa.array(list(numbers.values()), pa.float64()),
        ]
        return spark.createDataFrame(pa.table(columns, ["value", "number"]))
    return numbers.toDF("value", "number").selectExpr(
        "string(value) AS value", "double(number) AS number"
    )


def _lookup_inline(numbers: Mapping[str | None, float], value: Column) -> Column:
    map_args = [
        lit(item) for pair in numbers.items() if pair[0] is not None for item in pair
    ]
    return try_element_at(create_map(*map_args).cast("map<string, double>"), value)


def _with_lookup_value(df: DataFrame, key: str, numbers: Shares) -> DataFrame:
    """Add a ``number`` column by looking up the ``key`` column in ``numbers``. Unmatched keys get null."""
    if isinstance(numbers, Mapping) and len(numbers) <= MAX_INLINE_VALUES:
        return df.withColumn("number", _lookup_inline(numbers, col(key)))
    return lookup(
        df, _to_lookup_table(df.sparkSession, numbers).toDF(key, "number"), key
    )


def _compute_tempered_shares_table(
    totals: DataFrame, exponent: float, keep: float
) -> DataFrame:
    """Compute shares by water-filling: scale them up until uncapped values cover the shortfall of capped ones."""
    budget = keep * totals.agg(_sum_tokens()).first()[0]
    weight = F.pow("n_tokens", float(exponent))
    max_share = col("n_tokens") / budget
    scale, prev_capped_tokens = 0.0, -1
    while True:
        is_capped = weight * scale >= max_share
        capped_tokens, uncapped_weight = totals.agg(
            F.sum(col("n_tokens") * is_capped.cast("int")),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_tokens <= prev_capped_tokens or not uncapped_weight:
            return totals.select(
                "value", least(weight * scale, max_share).alias("share")
            )
        scale = (1 - capped_tokens / budget) / uncapped_weight
        prev_capped_tokens = capped_tokens


def compute_tempered_shares(
    profile: DataFrame,
    attribute: str,
    exponent: float,
    keep: float,
    max_named: int | None = None,
) -> Shares:
    """Compute shares proportional to each value's ``n_tokens ** exponent``: 1 preserves the mix, 0 makes it uniform.

    Every value with tokens gets a share, including null. Returns a DataFrame above ``GATHERED_ROWS`` values.
    Shares are capped at each value's available tokens, given that a fraction ``keep`` of all tokens is sampled.
    If ``max_named`` is set, values outside the top ``max_named`` by token count are pooled with null.
    """
    totals = (
        profile.groupBy(col(attribute).cast("string").alias("value"))
        .agg(_sum_tokens())
        .filter("n_tokens > 0")
    )
    if max_named is not None:
        top_values = (
            totals.filter("value IS NOT NULL")
            .orderBy(desc("n_tokens"), "value")
            .limit(max_named)
        )
        pooled = totals.join(
            top_values.selectExpr("value AS named"), expr("value = named"), "left"
        )
        totals = pooled.groupBy(col("named").alias("value")).agg(_sum_tokens())
    if totals.count() > GATHERED_ROWS:
        return _compute_tempered_shares_table(materialize(totals), exponent, keep)
    rows = sorted(
        totals.collect(),
        key=lambda row: (row.n_tokens ** (1 - exponent), repr(row.value)),
    )
    budget = keep * sum(n for _, n in rows)
    weights = np.array([n**exponent for _, n in rows], float)
    shares, remaining_share = {}, 1.0
    for (value, n), fraction in zip(
        rows, (weights / np.cumsum(weights[::-1])[::-1]).tolist()
    ):
        shares[value] = min(remaining_share * fraction, n / budget)
        remaining_share -= shares[value]
    return shares


@dataclass(frozen=True)
class Mixture:
    """Fitted raking ``factors`` and each value's ``expected`` sampled tokens, as a share of the token budget.

    ``max_error`` is the maximum absolute error against the target shares. It stays large if they are infeasible.
    """

    factors: Mapping[str, Shares]
    expected: Mapping[str, Shares]
    max_error: float

    def _values(self, attributes: Mapping[str, Column] | None) -> list[Column]:
        return [
            (attributes or {}).get(name, col(name)).cast("string")
            for name in self.factors
        ]

    def probability(self, attributes: Mapping[str, Column] | None = None) -> Column:
        """Return the sampling probability expression. Omitted attributes default to the column of the same name.

        Every factor is inlined as a literal. Use ``with_probability`` for high-cardinality or DataFrame factors.
        """
        product = lit(1.0)
        for value, factors in zip(self._values(attributes), self.factors.values()):
            if not isinstance(factors, Mapping):
                raise TypeError(
                    "Factors that are tables must be joined: use with_probability or sample"
                )
            product *= coalesce(_lookup_inline(factors, value), lit(factors[None]))
        return least(product, lit(1.0))

    def _weighed(
        self, docs: DataFrame, attributes: Mapping[str, Column] | None
    ) -> DataFrame:
        """Return each document as a ``row`` struct with its sampling ``probability``."""
        values = [
            value.alias(f"value_{axis}")
            for axis, value in enumerate(self._values(attributes))
        ]
        df = docs.select(struct("*").alias("row"), *values, lit(1.0).alias("product"))
        # The lookup join salts hot keys using the integer columns, so add a row hash.
        df = df.withColumn("spread", expr("xxhash64(string(row))"))
        for axis, factors in enumerate(self.factors.values()):
            default = (
                factors[None]
                if isinstance(factors, Mapping)
                else factors.filter("value IS NULL").first()[1]
            )
            product = col("product") * coalesce("number", lit(default))
            df = (
                _with_lookup_value(df, f"value_{axis}", factors)
                .withColumn("product", product)
                .drop("number")
            )
        return df.selectExpr("row", "least(product, 1D) AS probability")

    def with_probability(
        self, docs: DataFrame, attributes: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add or replace the ``probability`` column with each document's sampling probability."""
        weighted = self._weighed(docs, attributes)
        return weighted.withColumn("row", col("row").dropFields("probability")).select(
            "row.*", "probability"
        )

    def sample(
        self,
        docs: DataFrame,
        attributes: Mapping[str, Column] | None = None,
        seed: int = 0,
    ) -> DataFrame:
        """Return the documents whose ``draw`` is below their sampling probability, preserving all columns."""
        if all(
            isinstance(factors, Mapping) and len(factors) <= MAX_INLINE_VALUES
            for factors in self.factors.values()
        ):
            return docs.filter(draw(seed) < self.probability(attributes))
        weighted = self._weighed(docs, attributes).select("*", "row.doc_id", "row.text")
        return weighted.filter(draw(seed) < col("probability")).select("row.*")


def _aggregate_cells(profile: DataFrame, targets: Mapping[str, Shares]) -> DataFrame:
    """Sum tokens per observed combination of attribute values, mapping values not listed in the targets to null."""
    keys = [f"value_{axis}" for axis in range(len(targets))]
    cells = profile.groupBy(
        *[col(name).cast("string").alias(key) for name, key in zip(targets, keys)]
    ).agg(_sum_tokens())
    cells = cells.withColumn("spread", xxhash64(*keys))
    for key, shares in zip(keys, targets.values()):
        matched_value = when(col("number").isNotNull(), col(key))
        cells = (
            _with_lookup_value(cells, key, shares)
            .withColumn(key, matched_value)
            .drop("number")
        )
    return materialize(cells.groupBy(keys).agg(_sum_tokens()))


def _rake_in_memory(
    cells: DataFrame,
    targets: Mapping[str, Shares],
    keep: float,
    tolerance: float,
    max_sweeps: int,
) -> Mixture:
    levels = {
        name: [None, *(value for value in shares if value is not None)]
        for name, shares in targets.items()
    }
    target_shares = [
        np.array([targets[name].get(value, 0.0) for value in values], float)
        for name, values in levels.items()
    ]
    target_shares = [target / (target.sum() or 1.0) for target in target_shares]
    *columns, tokens = cells.toArrow().columns
    code_maps = [
        {value: code for code, value in enumerate(values)} for values in levels.values()
    ]
    codes = [
        np.fromiter(map(mapping.get, column.to_pylist()), np.intp)
        for mapping, column in zip(code_maps, columns)
    ]
    # Sort the cells so the floating-point sums, and therefore the sample, are deterministic.
    order = np.lexsort(codes)
    tokens = tokens.to_numpy().astype(np.float64)
    codes, max_share = [code[order] for code in codes], tokens[order] / (
        keep * tokens.sum() or 1.0
    )
    factors = [
        np.where(target > 0, keep ** (1 / len(target_shares)), 0.0)
        for target in target_shares
    ]

    def compute_marginal(axis: int) -> list[np.ndarray]:
        """Return each value's expected share and the portion of it from uncapped cells (probability < 1)."""
        probability = np.minimum(
            np.prod([factor[code] for factor, code in zip(factors, codes)], axis=0), 1.0
        )
        sampled = max_share * probability
        return [
            np.bincount(codes[axis], weights, len(target_shares[axis]))
            for weights in (sampled, sampled * (probability < 1))
        ]

    error = math.inf
    for _ in range(max_sweeps):
        for axis, target in enumerate(target_shares):
            expected, uncapped = compute_marginal(axis)
            # Assign any shortfall to uncapped cells only; otherwise a value that needs all its tokens never converges.
            adjustable = np.where(
                (expected < target) & (uncapped > 0), uncapped, expected
            )
            scale = np.divide(
                target - (expected - adjustable),
                adjustable,
                out=np.ones_like(target),
                where=adjustable > 0,
            )
            factors[axis] = np.minimum(factors[axis] * scale, math.exp(MAX_LOG_FACTOR))
        if (
            error := max(
                np.abs(compute_marginal(axis)[0] - target).max()
                for axis, target in enumerate(target_shares)
            )
        ) <= tolerance:
            break

    def to_mappings(vectors: list[np.ndarray]) -> dict[str, Shares]:
        return {
            name: dict(zip(values, vector.tolist()))
            for (name, values), vector in zip(levels.items(), vectors)
        }

    return Mixture(
        to_mappings(factors),
        to_mappings([compute_marginal(axis)[0] for axis in range(len(target_shares))]),
        float(error),
    )


def _rake_distributed(
    cells: DataFrame,
    targets: Mapping[str, Shares],
    keep: float,
    tolerance: float,
    max_sweeps: int,
) -> Mixture:
    """Run the ``_rake_in_memory`` algorithm using joins. Only factors from the last two iterations are stored."""
    spark = cells.sparkSession
    keys = cells.columns[:-1]
    folder = new_folder(spark, "raking")
    budget = keep * (cells.agg(_sum_tokens()).first()[0] or 0) or 1.0

    def to_null_safe_key(column: str, key: str) -> Column:
        return expr(f"coalesce('=' || {column}, '') AS {key}")

    def init_factors(shares: Shares, key: str) -> DataFrame:
        shares_df = _to_lookup_table(spark, shares).union(
            _to_lookup_table(spark, {None: 0.0})
        )
        target = F.sum("number") / (shares_df.agg(F.sum("number")).first()[0] or 1.0)
        factor = when(target > 0, keep ** (1 / len(keys))).otherwise(0.0)
        factors_df = shares_df.groupBy("value").agg(
            target.alias("goal"), factor.alias("factor")
        )
        return materialize(factors_df.select(to_null_safe_key("value", key), "*"))

    max_share = (col("n_tokens") / budget).alias("supply")
    cells = cells.select(
        *[to_null_safe_key(key, key) for key in keys],
        xxhash64(*keys).alias("spread"),
        max_share,
    )
    factors = [init_factors(shares, key) for shares, key in zip(targets.values(), keys)]
    lookup_joins = [
        LookupJoin.prepare(cells, table, key) for table, key in zip(factors, keys)
    ]

    def compute_marginal(axis: int) -> DataFrame:
        df = cells.withColumn("product", lit(1.0))
        for key, table, lookup_join in zip(keys, factors, lookup_joins):
            df = lookup_join.join(df, table.select(key, "factor"))
            df = df.withColumn("product", expr("product * factor")).drop("factor")
        expected = expr("sum(supply * least(product, 1)) AS reached")
        sums = df.groupBy(keys[axis]).agg(
            expected, expr("sum(if(product < 1, supply * product, 0)) AS growing")
        )
        return (
            factors[axis]
            .join(sums, keys[axis], "left")
            .fillna(0.0, ["reached", "growing"])
        )

    def compute_max_error(tables: list[DataFrame]) -> float:
        return max(table.agg(F.max("gap")).first()[0] for table in tables)

    error = expr("abs(reached - goal)")
    adjustable_sql = "if(reached < goal AND growing > 0, growing, reached)"
    scale_sql = f"coalesce(try_divide(goal - (reached - {adjustable_sql}), {adjustable_sql}), 1)"
    factor = expr(f"least(factor * {scale_sql}, exp({MAX_LOG_FACTOR})) AS factor")
    for sweep in range(max_sweeps):
        for axis, key in enumerate(keys):
            updated_factors = compute_marginal(axis).select(
                key, "value", "goal", factor, error.alias("gap")
            )
            factors[axis] = folder.write(f"factors_{axis}_{sweep % 2}", updated_factors)
        if compute_max_error(factors) <= tolerance:
            break
    fitted = [
        materialize(compute_marginal(axis).withColumn("gap", error))
        for axis in range(len(keys))
    ]

    def select_fitted(column: str) -> dict[str, Shares]:
        return {
            name: table.selectExpr("value", column)
            for name, table in zip(targets, fitted)
        }

    return Mixture(
        select_fitted("factor"),
        select_fitted("reached AS share"),
        compute_max_error(fitted),
    )


def _are_valid_shares(shares: Shares) -> bool:
    if isinstance(shares, Mapping):
        return all(0 <= share < math.inf for share in shares.values())
    return (
        _to_lookup_table(shares.sparkSession, shares)
        .filter("(number >= 0 AND number < double('inf')) IS NOT TRUE")
        .isEmpty()
    )


def rake(
    profile: DataFrame,
    targets: Mapping[str, Shares],
    keep: float,
    tolerance: float = 1e-9,
    max_sweeps: int = 1_000,
) -> Mixture:
    """Calibrate probabilities to sample an expected fraction ``keep`` of the tokens, in the target shares.

    Shares are normalized to sum to 1, and values without a share are not sampled. Sampling is without replacement,
    so a value with too few tokens is kept in full and misses its target. All rows count, including duplicates; null
    or negative ``n_tokens`` count as 0. An empty profile gives a mixture whose expected shares are all 0.
    The mixture holds DataFrames if any target is a DataFrame or there are more than ``GATHERED_ROWS`` cells.
    """
    if not (0 < keep <= 1 and targets):
        raise ValueError(
            "Raking needs 0 < keep <= 1, and targets for at least one attribute"
        )
    if not all(map(_are_valid_shares, targets.values())):
        raise ValueError("Shares must be finite and not negative")
    cells = _aggregate_cells(profile, targets)
    fits_in_memory = (
        all(isinstance(shares, Mapping) for shares in targets.values())
        and cells.count() <= GATHERED_ROWS
    )
    return (_rake_in_memory if fits_in_memory else _rake_distributed)(
        cells, targets, keep, tolerance, max_sweeps
    )
