"""Resumable batch scoring for large sets of user-item pairs."""

from __future__ import annotations

import math
from dataclasses import astuple

from pyspark.sql import DataFrame

from starcast.operators.cleaning import checksum
from starcast.operators.knn import ItemKnn, KnnParams
from starcast.schema import USER_ITEM_KEY
from starcast.sources.storage import Folder, materialize, scratch_scope
from starcast.sources.versioned import AppendTable

# Bounds the work lost to an interruption. Every batch rereads the model, so use larger batches for a large model.
PAIRS_PER_BATCH = 50_000_000


def score_in_batches(
    train: DataFrame,
    requests: DataFrame,
    output: Folder,
    params: KnnParams = KnnParams(),
    pairs_per_installment: int = PAIRS_PER_BATCH,
) -> DataFrame:
    """Score each distinct pair in ``requests`` with item-based kNN, appending to ``predictions`` under ``output``.

    Pairs already scored with the same ratings and ``params`` are skipped. Different ratings or settings use a
    separate subfolder. Requests with a null user or item id are dropped.
    """
    model_name = "-".join(map(str, ["ratings", checksum(train), *astuple(params)]))
    schema = "user_id long, item_id long, prediction double, source string"
    table = AppendTable(output / "predictions" / model_name, schema)
    requested = requests.select(USER_ITEM_KEY).dropna().distinct()
    with scratch_scope(output.spark):
        pending = materialize(requested.join(table.read(), USER_ITEM_KEY, "left_anti"))
        n_batches = math.ceil(pending.count() / pairs_per_installment)
        if n_batches:
            model = ItemKnn.fit(train, params, targets=pending)
            first_version = max(table.versions(), default=0) + 1
            for batch_idx in range(n_batches):
                pairs = pending.filter(
                    f"pmod(xxhash64(item_id, user_id), {n_batches}) = {batch_idx}"
                )
                table.write(first_version + batch_idx, model.predict(pairs))
    return table.read().join(requested, USER_ITEM_KEY, "left_semi")
