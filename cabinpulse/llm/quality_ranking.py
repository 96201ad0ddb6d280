"""Score document quality with a Bradley-Terry model trained on preference pairs.

A text's strength is linear in its features, and the probability that one text is preferred to
another is the logistic function of their strength difference. Pairs only determine differences, so
the rejection threshold is chosen after training, at a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, exp, expr, floor, lit, xxhash64

from cabinpulse.llm.columns import text_or_empty
from cabinpulse.llm.text_features import FEATURES, text_features
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import salted_join

SAMPLE_ROWS_PER_LABEL = 10_000
PAIRS_PER_ROW = 4
PASS_SCORE = 0.7
_L2_PENALTY = 1e-4
_KNOT_QUANTILES = (0.1, 0.3, 0.5, 0.7, 0.9)
# The strength histogram has at most 2 * 64 * 256 + 1 bins, regardless of corpus size.
_MAX_STRENGTH, _BINS_PER_UNIT = 256, 64


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model on a linear spline basis, which allows nonlinear feature effects."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, chosen: np.ndarray, rejected: np.ndarray
    ) -> Ranker:
        """Minimize the L2-regularized logistic loss of ranking ``chosen[i]`` above ``rejected[i]``.

        Both arrays hold row indices into ``features``. Without pairs, every text has strength 0.
        """
        if not len(chosen):
            return cls(np.zeros((0, len(FEATURES))), np.zeros(len(FEATURES)))
        knots = np.quantile(features, _KNOT_QUANTILES, axis=0)
        basis = _spline_basis(features, knots)
        scale = np.maximum(basis.std(axis=0), 0.01)
        return cls(
            knots, _fit_newton((basis[chosen] - basis[rejected]) / scale) / scale
        )

    def strength(self, features: Column) -> Column:
        """Compute strengths from a ``text_features`` column. Texts without words get the minimum."""

        @arrow_udf("double")
        def bradley_terry(batch: pa.Array) -> pa.Array:
            matrix = _to_feature_matrix(batch)
            strengths = (_spline_basis(matrix, self.knots) * self.weights).sum(axis=1)
            strengths[~matrix.any(axis=1)] = -np.inf
            return pa.array(strengths.clip(-_MAX_STRENGTH, _MAX_STRENGTH))

        return bradley_terry(features)


def fit_on_pairs(
    pairs: DataFrame, max_pairs: int = 2 * SAMPLE_ROWS_PER_LABEL
) -> Ranker:
    """Fit a ranker on up to ``max_pairs`` hash-sampled pairs of ``better`` and ``worse`` texts."""
    feature_columns = [
        text_features(text_or_empty(side)).alias(side) for side in ("better", "worse")
    ]
    pair_features = pairs.select(
        xxhash64("better", "worse").alias("draw"), *feature_columns
    )
    sample = (
        materialize_result(pair_features, "pair-features")
        .orderBy("draw")
        .limit(max_pairs)
        .toArrow()
    )
    features = np.concatenate(
        [_to_feature_matrix(side.combine_chunks()) for side in sample.columns[1:]]
    )
    return Ranker.fit(features, *np.arange(len(features)).reshape(2, len(sample)))


def score_documents(docs: DataFrame, ranker: Ranker, reject_share: float) -> DataFrame:
    """Score documents as in ``score_by_labels``, rejecting the lowest-scoring ``reject_share``."""
    doc_features = docs.select(
        "doc_id", text_features(text_or_empty()).alias("features")
    )
    return _score_rows(
        doc_features.withColumn("label", lit(None).cast("int")), ranker, reject_share
    )


def score_by_labels(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
) -> DataFrame:
    """Train on ``labels`` (``doc_id`` and ``quality``, 1 preferred over 0) and score every row.

    The ranker is fitted on pairs drawn from up to ``rows_per_label`` hash-sampled documents per
    label. The threshold is the ``reject_share`` quantile of the strengths, by default the quantile
    that maximizes accuracy on the labels. Returns ``doc_id``, ``score`` (0 to 1, equal to
    ``PASS_SCORE`` at the threshold), ``predicted`` (1 at or above it) and ``strength``.

    Scores depend only on the text, so identical texts get the same score and prediction. Null texts
    and texts without words score lowest and never pass. Their labels are ignored, as are labels
    other than 0 and 1, labels with null ids, and conflicting labels. If either class is missing,
    all other texts tie, and they pass unless the labels are all 0. Duplicate rows are each scored,
    empty input returns no rows, and other columns are ignored.
    """
    resolved_labels = (
        labels.selectExpr("doc_id", "quality")
        .where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(if(min(quality) = max(quality), min(quality), NULL)) AS label"))
    )
    doc_features = docs.select(
        "doc_id", text_features(text_or_empty()).alias("features")
    )
    with Workspace(docs.sparkSession, "quality-ranking") as workspace:
        df = salted_join(
            workspace.store(doc_features), resolved_labels, ["doc_id"], "left"
        )
        df = df.withColumn("label", expr("if(array_max(features) > 0, label, NULL)"))
        df = workspace.store(df.withColumn("draw", xxhash64("doc_id", "features")))
        positives, negatives = (
            _sample_features(df.where(f"label = {label}"), rows_per_label)
            for label in (1, 0)
        )
        n_pairs = (
            PAIRS_PER_ROW * max(len(positives), len(negatives))
            if len(positives) and len(negatives)
            else 0
        )
        chosen = np.arange(n_pairs) % max(len(positives), 1)
        rejected = len(positives) + np.random.default_rng(0).permutation(n_pairs) % max(
            len(negatives), 1
        )
        return _score_rows(
            df,
            Ranker.fit(np.concatenate([positives, negatives]), chosen, rejected),
            reject_share,
        )


def _score_rows(df: DataFrame, ranker: Ranker, reject_share: float | None) -> DataFrame:
    strengths = df.select(
        "doc_id", "label", ranker.strength(col("features")).alias("strength")
    )
    strengths = materialize_result(strengths, "strengths")
    margin = col("strength") - _rejection_threshold(strengths, reject_share)
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(-margin))
    prediction = (score >= PASS_SCORE).cast("int")
    return strengths.select(
        "doc_id", score.alias("score"), prediction.alias("predicted"), "strength"
    )


def _rejection_threshold(strengths: DataFrame, reject_share: float | None) -> float:
    """Return a strength quantile, placed between histogram bins, ignoring texts without words."""
    valid_strengths = strengths.where(col("strength") > -_MAX_STRENGTH)
    histogram = valid_strengths.groupBy(
        floor(col("strength") * _BINS_PER_UNIT).alias("bin")
    ).agg(count("*"), expr("count_if(label = 0) - count_if(label = 1)"))
    bins, counts, gains = (
        column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
    )
    if not len(bins):
        return 0.0
    thresholds = np.concatenate(
        [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
    )
    cdf = np.append(0, np.cumsum(counts)) / counts.sum()
    if reject_share is None:
        cumulative_gains = np.append(0, np.cumsum(gains))
        best_indices = np.flatnonzero(cumulative_gains == cumulative_gains.max())
        midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
        reject_share = cdf[
            best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
        ]
    return float(thresholds[np.abs(cdf - reject_share).argmin()] / _BINS_PER_UNIT)


def _sample_features(df: DataFrame, limit: int) -> np.ndarray:
    """Collect features of the rows with the lowest ``draw``, prefiltering to reduce the shuffle."""
    fraction = min(1.0, (2 * limit + 100) / max(df.count(), 1))
    candidates = df.where(col("draw") <= math.ldexp(2 * fraction - 1, 63))
    return _to_feature_matrix(
        candidates.orderBy("draw").limit(limit).toArrow()["features"].combine_chunks()
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _spline_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Expand features into a linear spline basis, median-centered to keep strengths near 0."""

    def add_hinge_terms(values: np.ndarray) -> np.ndarray:
        return np.hstack([values, *[np.maximum(values - knot, 0) for knot in knots]])

    return (
        add_hinge_terms(features) - add_hinge_terms(knots[len(knots) // 2])
        if len(knots)
        else features
    )


def _fit_newton(differences: np.ndarray) -> np.ndarray:
    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    while True:
        error_probs = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - error_probs @ differences / len(error_probs)
        weighted = (
            differences
            * np.sqrt(error_probs * (1 - error_probs) / len(error_probs))[:, None]
        )
        step = np.linalg.solve(
            weighted.T @ weighted + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        if gradient @ step < 1e-10:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
