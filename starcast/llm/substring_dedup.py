"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus (Lee et al., 2022).

A suffix array of the whole corpus would not fit on one machine. Instead, sliding windows of the minimum length are
partitioned by a routing key (``route``), so that equal windows share a route, and each route is searched with its
own Burrows-Wheeler transform:

1. Each window gets a content-defined anchor. Windows whose anchor occurs only once cannot repeat and are dropped.
2. Each anchor is routed to one region of one text that contains it, which keeps the windows of a duplicated passage
   together as one piece. A frequent anchor gets its own route, unless it spans a whole window.
3. Identical pieces are deduplicated and searched once, weighted by their count.
4. The pieces of routes that are still oversized are processed recursively as a separate corpus, with longer
   anchors. At the last level the anchors are whole windows, which eliminates the remaining skew.

Both texts and pieces are keyed by two 64-bit integers, ``high`` and ``low``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    expr,
    first,
    length,
    lit,
    xxhash64,
)

from starcast.llm.kernels.anchors import find_anchor_runs, extract_pieces, remove_spans
from starcast.llm.kernels.bwt import search_routes
from starcast.llm.rows import doc_id, text_or_empty
from starcast.operators.joins import lookup
from starcast.session import session_setting, shuffle_partitions
from starcast.sources.storage import materialize

HASH_COLUMNS = ["high", "low"]

# An anchor is frequent above FREQUENT_ANCHOR runs. A region contains about 2 * REGION_ANCHORS anchors.
FREQUENT_ANCHOR = 128
REGION_ANCHORS = 32

MAX_ROUTE_BYTES = 1 << 20
MAX_ROUTE_PIECES = 384

# Every step materializes its result, after which its shuffle files only waste disk space.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _route_candidate_runs(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    """Return each text's sorted ``runs`` of candidate duplicate windows, with their routes."""
    schema = (
        "high long, low long, start int, n_windows int, anchor long, recurs boolean"
    )
    runs = materialize(
        texts.mapInArrow(
            lambda batches: find_anchor_runs(batches, window_bytes, anchor_bytes),
            schema,
        )
    )
    region_sql = f"xxhash64(high, low, start DIV {REGION_ANCHORS * (window_bytes - anchor_bytes + 1)})"
    # A whole-window anchor has no context that could skew its route, and routing by it would yield one piece per byte.
    route_sql = (
        "region"
        if anchor_bytes == window_bytes
        else f"if(n_runs > {FREQUENT_ANCHOR}, anchor, region)"
    )
    routes = (
        runs.groupBy("anchor")
        .agg(
            expr("count(*) AS n_runs"),
            expr("any(recurs) AS recurs"),
            expr(f"min({region_sql}) AS region"),
        )
        .filter("n_runs > 1 OR recurs")
        .selectExpr("anchor", f"{route_sql} AS route")
    )
    runs_by_text = lookup(
        runs.drop("recurs"), materialize(routes), "anchor", "inner"
    ).groupBy(HASH_COLUMNS)
    return materialize(
        runs_by_text.agg(
            expr("sort_array(collect_set(struct(start, n_windows, route))) AS runs")
        )
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("route", *HASH_COLUMNS).agg(
        expr("int(least(sum(weight), 2)) AS weight"),
        first("content", ignorenulls=True).alias("content"),
    )


def _covered_spans_sql(window_bytes: int) -> str:
    """Build SQL that merges the sorted, disjoint runs in ``windows`` into the maximal ranges their windows cover."""
    first_runs = f"filter(windows, (run, n) -> n = 0 OR run.start >= windows[n - 1].stop + {window_bytes})"
    last_runs = f"filter(windows, (run, n) -> n = size(windows) - 1 OR windows[n + 1].start >= run.stop + {window_bytes})"
    span = f"struct(first.start AS start, last.stop + {window_bytes - 1} AS stop)"
    return f"zip_with({first_runs}, {last_runs}, (first, last) -> {span})"


def _find_repeated_windows(
    texts: DataFrame, window_bytes: int, anchor_sizes: Sequence[int]
) -> DataFrame:
    """Return the sorted, maximal runs of repeated ``windows`` for each weighted text that has any."""
    anchor_bytes, *remaining_sizes = anchor_sizes
    pieces = texts.join(
        _route_candidate_runs(texts, window_bytes, anchor_bytes), HASH_COLUMNS
    ).mapInArrow(
        lambda batches: extract_pieces(batches, window_bytes),
        "text_high long, text_low long, shift int, route long, high long, low long, weight int, n_bytes int, "
        "content binary",
    )
    searchable = pieces = materialize(pieces)
    recursive_matches = None
    if remaining_sizes:
        routes = (
            pieces.select("route", *HASH_COLUMNS, "n_bytes").distinct().groupBy("route")
        )
        is_skewed = f"sum(n_bytes) > {MAX_ROUTE_BYTES} OR count(*) > {MAX_ROUTE_PIECES} AS crowded"
        hot_routes = materialize(
            routes.agg(expr(is_skewed)).filter("crowded").select("route")
        )
        if not hot_routes.isEmpty():
            searchable = lookup(pieces, hot_routes, "route", "left_anti")
            hot_pieces = materialize(
                _deduplicate_pieces(
                    lookup(pieces, hot_routes, "route", "left_semi")
                ).drop("route")
            )
            recursive_matches = _find_repeated_windows(
                hot_pieces, window_bytes, remaining_sizes
            )
    # The partition count is fixed because the search costs far more per byte than Spark assumes.
    by_route = _deduplicate_pieces(searchable).repartition(
        shuffle_partitions(texts.sparkSession), "route"
    )
    matches = by_route.sortWithinPartitions("route").mapInArrow(
        lambda batches: search_routes(batches, window_bytes),
        "high long, low long, windows array<struct<start int, stop int>>",
    )
    matches = materialize(
        matches if recursive_matches is None else matches.union(recursive_matches)
    )
    text_matches = lookup(
        pieces.select("text_high", "text_low", "shift", *HASH_COLUMNS),
        matches,
        HASH_COLUMNS,
        "inner",
    )
    windows_sql = "sort_array(collect_set(struct(start + shift AS start, stop + shift AS stop))) AS windows"
    return (
        text_matches.selectExpr(
            "text_high AS high", "text_low AS low", "shift", "inline(windows)"
        )
        .groupBy(HASH_COLUMNS)
        .agg(expr(windows_sql))
        .selectExpr(*HASH_COLUMNS, f"{_covered_spans_sql(1)} AS windows")
    )


def _windows_to_spans(matches: DataFrame, window_bytes: int) -> DataFrame:
    """Convert runs of windows to the maximal byte ``spans`` they cover."""
    return matches.selectExpr(
        *HASH_COLUMNS, f"{_covered_spans_sql(window_bytes)} AS spans"
    )


def remove_repeated_substrings(docs: DataFrame, min_length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs at another position.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the removed ``spans`` (``start``, ``stop``) and the
    ``kept`` bytes. Texts are treated as UTF-8 bytes of any length, so a span may end inside a character. All
    occurrences are removed, including overlapping ones and those within one document; matches never cross document
    boundaries. Nothing is removed from null, empty or short texts. Duplicate rows count as repeats of each other,
    and ids may be duplicated or null. Empty input returns no rows, and other columns are ignored.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        doc_id(),
        coalesce(doc_id(), lit(0)).alias("high"),
        xxhash64(text_or_empty()).alias("low"),
        lit(1).alias("weight"),
        text_or_empty().cast("binary").alias("content"),
    )
    anchor_sizes = sorted(
        {max(min_length * percent // 100, 1) for percent in (32, 88, 100)}
    )
    with session_setting(docs.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        eligible = texts.drop("doc_id").filter(length("content") >= min_length)
        spans = materialize(
            _windows_to_spans(
                _find_repeated_windows(eligible, min_length, anchor_sizes), min_length
            )
        )
    remove_spans_udf = arrow_udf(
        lambda contents, span_lists: remove_spans(contents, span_lists), "binary"
    )
    return texts.join(spans, HASH_COLUMNS, "left").select(
        "doc_id",
        length("content").cast("long").alias("n_bytes"),
        expr("coalesce(spans, array()) AS spans"),
        coalesce(
            remove_spans_udf(expr("if(spans IS NULL, NULL, content)"), "spans"),
            "content",
        ).alias("kept"),
    )
