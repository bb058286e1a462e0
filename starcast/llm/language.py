"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2014).

Fits a one-vs-rest regression per language. The kernel is evaluated against a small set of landmark texts
(Nystrom approximation), so the normal equations have a fixed size and are aggregated from per-task partial sums.
Landmarks and coefficients are precombined into a weight matrix, so scoring takes one matrix product per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_position,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    map_from_arrays,
    xxhash64,
)

from starcast.llm.kernels.spectrum import (
    Landmarks,
    classify,
    accumulate_normal_equations,
    compute_spectra,
)
from starcast.llm.rows import doc_id, uniform, text_or_empty
from starcast.operators.ordering import top_k
from starcast.sources.storage import Folder, materialize

UNDETERMINED = "und"

# Limits the number of partial sums of the normal equations collected to the driver.
MAX_FITTING_TASKS = 32

SAVED_MODEL_SCHEMA = pa.schema(
    {"lang": pa.string(), "max_n": pa.int32(), "weights": pa.list_(pa.float32())}
)


@dataclass(frozen=True)
class LanguageParams:
    """Training parameters. Up to ``max_per_language`` distinct, untruncated texts per language are sampled by hash.

    Landmarks are split evenly across languages, so the number of languages must not exceed ``n_landmarks``.
    """

    max_n: int = 4
    n_landmarks: int = 256
    max_per_language: int = 1_000
    regularization: float = 0.01


def _sample_examples(
    docs: DataFrame, params: LanguageParams
) -> tuple[DataFrame, list[str]]:
    """Return the sample (``text``, ``lang`` and per-language rank ``place``) and the sorted list of languages."""
    labeled = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    )
    labeled = labeled.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").withColumn(
        "lot", xxhash64("text")
    )
    hashes = materialize(labeled.select("lang", "lot"))
    counts = hashes.groupBy("lang").agg(approx_count_distinct("lot"))
    sizes = dict(counts.limit(params.n_landmarks + 1).collect())
    if len(sizes) > params.n_landmarks:
        raise ValueError(
            f"There are more languages than the {params.n_landmarks} landmarks"
        )
    languages = sorted(sizes)
    # Prefilter so each language's task ranks few hashes. Oversampling by 2x makes a shortfall very unlikely.
    size = map_from_arrays(
        lit(list(sizes)).cast("array<string>"),
        lit(list(sizes.values())).cast("array<long>"),
    )
    candidates = hashes.filter(
        uniform("lot") * size[col("lang")] < 2 * params.max_per_language + 100
    ).distinct()
    sampled = materialize(
        top_k(candidates, ["lang"], [uniform("lot")], params.max_per_language, "place")
    )
    return (
        materialize(
            labeled.join(broadcast(sampled), ["lang", "lot"]).dropDuplicates(
                ["lang", "lot"]
            )
        ),
        languages,
    )


def _solve_kernel_ridge(
    gram: np.ndarray, sums: np.ndarray, regularization: float
) -> np.ndarray:
    """Solve (K'K + regularization * gram) x = K'Y in the span of the landmarks, even if ``gram`` is rank-deficient."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    basis = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )
    ktk, kty = np.hsplit(sums, [len(gram)])
    ridge_matrix = basis.T @ ktk @ basis + regularization * np.eye(basis.shape[1])
    return basis @ np.linalg.solve(ridge_matrix, basis.T @ kty)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has one row per hash bucket and one column (about 0.5 MB) per language."""

    languages: Sequence[str]
    weights: np.ndarray | None
    max_n: int

    @classmethod
    def fit(
        cls, docs: DataFrame, params: LanguageParams = LanguageParams()
    ) -> LanguageModel:
        """Train on deduplicated ``text`` and ``lang`` pairs, skipping rows with a null language or no letters."""
        examples, languages = _sample_examples(docs, params)
        max_n, n_classes = params.max_n, len(languages)
        if not languages:
            return cls(languages, None, max_n)
        landmark_examples = examples.filter(
            f"place <= {params.n_landmarks // n_classes}"
        )
        spectra = landmark_examples.select(
            arrow_udf(lambda texts: compute_spectra(texts, max_n), "binary")("text")
        )
        landmarks = Landmarks(sorted(spectra.toArrow()[0].to_pylist()))
        partial_sums = (
            examples.select(
                "text", (array_position(lit(languages), col("lang")) - 1).alias("class")
            )
            .coalesce(MAX_FITTING_TASKS)
            .mapInArrow(
                lambda batches: accumulate_normal_equations(
                    batches, landmarks, n_classes, max_n
                ),
                "sums binary",
            )
        )
        sums = sum(map(np.frombuffer, partial_sums.toArrow()[0].to_pylist())).reshape(
            len(landmarks.gram), -1
        )
        return cls(
            languages,
            landmarks.fold(
                _solve_kernel_ridge(landmarks.gram, sums, params.regularization)
            ),
            max_n,
        )

    @classmethod
    def load(cls, folder: Folder) -> LanguageModel:
        saved = folder.read("languages").toArrow().sort_by("lang")
        if not saved.num_rows:
            return cls([], None, LanguageParams.max_n)
        weights = np.column_stack([row.values.to_numpy() for row in saved["weights"]])
        return cls(saved["lang"].to_pylist(), weights, saved["max_n"][0].as_py())

    def save(self, folder: Folder) -> None:
        """Write the model to the ``languages`` table, one row per language, for reuse on unlabeled corpora."""
        rows = [
            {
                "lang": lang,
                "max_n": self.max_n,
                "weights": self.weights[:, column].copy(),
            }
            for column, lang in enumerate(self.languages)
        ]
        folder.write(
            "languages",
            folder.spark.createDataFrame(
                pa.Table.from_pylist(rows, SAVED_MODEL_SCHEMA)
            ),
        )

    def _verdict(self, spark: SparkSession, text: Column) -> Column:
        if self.weights is None:
            return expr("struct(-1 AS class, 0D AS score)")
        weights = spark.sparkContext.broadcast(self.weights)
        max_n = self.max_n
        return arrow_udf(
            lambda texts: classify(texts, weights.value, max_n),
            "class int, score double",
        )(text)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1] for each input row, based only on its full text.

        Null texts and texts with no letters get ``und`` with score 0, as do all texts if the model is empty.
        Ties go to the language that sorts first. IDs may be duplicated or null, empty input returns no rows, and
        other columns are ignored.
        """
        predictions = docs.select(
            doc_id(), self._verdict(docs.sparkSession, text_or_empty()).alias("verdict")
        )
        language = lit([UNDETERMINED, *self.languages])[col("verdict.class") + 1]
        return predictions.select(
            "doc_id", language.alias("lang_pred"), "verdict.score"
        )
