"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class is modelled as a Gaussian over transformed text `measures`. The class covariance is
shrunk towards the pooled covariance of both classes, then towards the overall feature variances,
which keeps it invertible even with few or near-identical examples. The Cholesky factors are
inverted once, so scoring a batch takes one matrix multiplication per class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from halfstar.llm.measures import Measures
from halfstar.llm.texts import map_texts
from halfstar.sources.scratch import stage
from halfstar.workers import map_batches, pickle_by_value

THRESHOLD = 0.7
POOLING = 0.1
SHRINKAGE = 0.05

# Feature order: log word count, log ratios, then arcsine-square-root transformed fractions.
_RATIO_FEATURES = (("word_chars", "n_words"), ("n_words", "n_lines"))
_FRACTION_FEATURES = (
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_letter_words", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)
N_FEATURES = 1 + len(_RATIO_FEATURES) + len(_FRACTION_FEATURES)

_MIN_VARIANCE = 1e-6
_MOMENTS_SCHEMA = pa.schema(
    [("label", pa.int64()), ("cell", pa.int64()), ("total", pa.float64())]
)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, transformed to be closer to normally distributed."""
    m = Measures(texts)
    ratios = [np.log((m[num] + 1) / (m[denom] + 1)) for num, denom in _RATIO_FEATURES]
    fractions = [
        np.arcsin(np.sqrt(m[num] / np.maximum(m[denom], 1)))
        for num, denom in _FRACTION_FEATURES
    ]
    return np.column_stack([np.log1p(m["n_words"]), *ratios, *fractions])


class Gaussian(NamedTuple):
    """Per-class parameters: mean, inverse Cholesky factor of the covariance, and log prior."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        sq_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior + np.log(np.diag(self.whitening)).sum() - sq_mahalanobis / 2
        )


class QualityModel(NamedTuple):
    """Binary classifier that scores each row independently. Null text is treated as empty.

    Identical texts get identical scores, null ids are preserved, and other columns have no effect.
    """

    bad: Gaussian
    good: Gaussian

    def probability(self, text: Column) -> Column:
        """Return the posterior probability that a text has label 1."""
        return map_texts(
            text, lambda texts: self.posterior(extract_features(texts)), pa.float64()
        )

    def classify(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= threshold, else 0)."""
        return _verdicts(docs, self.probability(col("text")), threshold)

    def keep(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows scoring at or above the threshold, preserving all columns."""
        return docs.where(self.probability(col("text")) >= threshold)

    def posterior(self, features: np.ndarray) -> pa.Array:
        """Return the posterior probability of label 1 for each row from `extract_features`."""
        log_odds = self.good.log_joint(features) - self.bad.log_joint(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> QualityModel:
    """Fit a model on the ``docs`` labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    ``pooling`` weights the pooled covariance and ``shrinkage`` weights the overall variances.
    Other labels and null ids are ignored. Labels are deduplicated, but documents are not.
    A class with no examples falls back to the overall mean and covariance, so with fewer than two
    classes present every text gets the same score: the smoothed proportion of label 1.
    """
    return _fit(_featurize(docs), labels, pooling, shrinkage)


def fit_and_classify(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    pooling: float = POOLING,
    shrinkage: float = SHRINKAGE,
) -> tuple[QualityModel, DataFrame]:
    """Fit as in `fit_quality_model` and classify the same ``docs``, extracting features once."""
    features_df = stage(_featurize(docs))
    model = _fit(features_df, labels, pooling, shrinkage)

    def score_batch(feature_lists: pa.Array) -> pa.Array:
        return model.posterior(
            feature_lists.flatten().to_numpy().reshape(-1, N_FEATURES)
        )

    score = arrow_udf(pickle_by_value(score_batch), "double")("features")
    return model, _verdicts(features_df, score, threshold)


def _featurize(docs: DataFrame) -> DataFrame:
    features = map_texts(col("text"), _extract_feature_lists, pa.list_(pa.float64()))
    return docs.select("doc_id", features.alias("features"))


def _verdicts(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = df.select("doc_id", score.alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit(
    features_df: DataFrame, labels: DataFrame, pooling: float, shrinkage: float
) -> QualityModel:
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError(
            "pooling must be from 0 to 1, and shrinkage above 0 and at most 1."
        )
    moments = _compute_class_moments(features_df, labels)
    n_total = moments[:, 0, 0].sum()
    overall_stats = _mean_and_covariance(moments.sum(axis=0))
    class_stats = [
        _mean_and_covariance(m) if m[0, 0] else overall_stats for m in moments
    ]
    pooled_cov = sum(
        m[0, 0] * stats[1] for m, stats in zip(moments, class_stats)
    ) / max(n_total, 1)
    variances = np.diag(np.maximum(np.diag(overall_stats[1]), _MIN_VARIANCE))

    gaussians = []
    for m, (mean, covariance) in zip(moments, class_stats):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * variances
        )
        prior = (m[0, 0] + 1) / (n_total + 2)
        gaussians.append(Gaussian(mean, np.linalg.inv(cholesky_factor), np.log(prior)))
    return QualityModel(*gaussians)


def _compute_class_moments(features_df: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer products of ``[1, *features]`` per class, without shuffling any text."""
    valid_labels = (
        labels.where(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    train_df = features_df.join(valid_labels, "doc_id")
    sums = (
        map_batches(train_df, _sum_products, _MOMENTS_SCHEMA)
        .groupBy("label", "cell")
        .sum("total")
    )
    moments = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for label, cell, total in sums.collect():
        moments[label].flat[cell] = total
    return moments


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * N_FEATURES, extract_features(texts).ravel()
    )


def _sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((2, N_FEATURES + 1, N_FEATURES + 1))
    for batch in batches:
        features = batch["features"].flatten().to_numpy().reshape(-1, N_FEATURES)
        features = np.insert(features, 0, 1, axis=1)
        for label, total in enumerate(totals):
            class_features = features[batch["quality"].to_numpy() == label]
            total += class_features.T @ class_features
    label, cell = np.divmod(np.arange(totals.size), totals[0].size)
    yield pa.record_batch([label, cell, totals.ravel()], _MOMENTS_SCHEMA)


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / max(moments[0, 0], 1)
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
