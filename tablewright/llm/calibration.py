"""Probability calibration by isotonic regression or Platt scaling, both fitted on a histogram of bounded size."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BINS = 2048
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class LabelHistogram:
    """Mean score, row count and positive label count for each non-empty bin, in ascending score order."""

    scores: np.ndarray
    rows: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(
        cls, scored_df: DataFrame, min_score: float, max_score: float
    ) -> "LabelHistogram":
        """Build a histogram from ``score`` and ``label``. Out-of-range scores go to underflow and overflow bins."""
        grouped_by_bin = scored_df.groupBy(
            F.width_bucket("score", F.lit(min_score), F.lit(max_score), NUM_BINS).alias(
                "bin"
            )
        )
        bin_stats = sorted(
            grouped_by_bin.agg(F.avg("score"), F.count("*"), F.sum("label")).collect()
        )
        return cls(*np.array(bin_stats, float).reshape(-1, 4).T[1:])

    def with_row(self, score: float, label: int) -> "LabelHistogram":
        """Return a copy with one observation added as a separate bin."""
        index = np.searchsorted(self.scores, score)
        return LabelHistogram(
            np.insert(self.scores, index, score),
            np.insert(self.rows, index, 1),
            np.insert(self.positives, index, label),
        )


@dataclass(frozen=True)
class Isotonic:
    """Isotonic regression: the best-fitting non-decreasing step function, linearly interpolated between steps."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, histogram: LabelHistogram) -> "Isotonic":
        """Fit with the pool adjacent violators algorithm. An empty histogram yields a constant probability of 0.5."""
        pools: list[tuple[float, float, float, float]] = []
        for max_score, row_count, positives in zip(
            histogram.scores, histogram.rows, histogram.positives
        ):
            min_score = max_score
            while pools and pools[-1][3] * row_count >= positives * pools[-1][2]:
                min_score, _, prev_row_count, prev_positives = pools.pop()
                row_count = row_count + prev_row_count
                positives = positives + prev_positives
            pools.append((min_score, max_score, row_count, positives))
        steps = np.array(pools or [(0, 0, 2, 1)], float)
        return cls(steps[:, :2].ravel(), np.repeat(steps[:, 3] / steps[:, 2], 2))

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)


@dataclass(frozen=True)
class Sigmoid:
    """Platt scaling: a logistic function of the raw score."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, histogram: LabelHistogram) -> "Sigmoid":
        """Fit by maximum likelihood with Platt's label smoothing, which keeps the slope finite for separable data."""
        positives = histogram.positives
        negatives = histogram.rows - histogram.positives
        targets = positives * (positives.sum() + 1) / (
            positives.sum() + 2
        ) + negatives / (negatives.sum() + 2)
        features = np.column_stack([histogram.scores, np.ones_like(histogram.scores)])

        def log_loss(weights: np.ndarray) -> float:
            return histogram.rows @ np.logaddexp(0, features @ weights) - targets @ (
                features @ weights
            )

        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probabilities = np.exp(-np.logaddexp(0, -features @ weights))
            hessian = (
                features.T
                * (histogram.rows * probabilities * (1 - probabilities))
                @ features
            )
            newton_step = (
                np.linalg.pinv(hessian)
                @ features.T
                @ (targets - histogram.rows * probabilities)
            )
            weights = min(
                (weights + newton_step / 2**halvings for halvings in range(20)),
                key=log_loss,
            )
        return cls(*weights.tolist())

    def __call__(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))
