"""Grade text quality using ordinal regression with a cumulative logit link (McCullagh, 1980).

All grades share one weight per hashed text feature, giving each text a single latent quality score.
Ordered thresholds divide that scale: P(grade >= g) = sigmoid(quality - threshold of g).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, exp, lit

from adtally.llm.arrays import (
    offsets_to_row_indices,
    release_unused_memory,
    find_run_offsets,
    splitmix64,
    iter_text_slices,
)
from adtally.llm.frames import unnest_columns, nest_columns
from adtally.llm.training import Sample, SampleLimit, sample_labelled_documents, sigmoid
from adtally.llm.words import WordSpans

FEATURE_BITS = 18
_MAX_REPEAT_LENGTH = 4


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse matrix with a row per text and a column per hashed feature."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _FeatureMatrix:
        """Hash each word, its first byte, last two bytes, length and repeat distance as features.

        Each value is the square root of the fraction of words with that feature, which normalizes
        for text length.
        """
        words = WordSpans.split(texts)
        hashes = words.hashes()
        doc_idx = offsets_to_row_indices(words.bounds)
        suffix_len = np.minimum(words.lengths, 2)
        repeat_gaps = np.zeros(len(hashes), np.uint64)
        for gap in range(_MAX_REPEAT_LENGTH, 0, -1):
            repeat_gaps[gap:][
                (hashes[gap:] == hashes[:-gap]) & (doc_idx[gap:] == doc_idx[:-gap])
            ] = gap
        features = (
            hashes,
            words.data[words.starts],
            words.read(words.starts + words.lengths - suffix_len, suffix_len),
            words.lengths,
            repeat_gaps,
        )
        cells = np.empty((len(features), len(hashes)), np.uint32)
        for i, feature in enumerate(features):
            cells[i] = (
                splitmix64(feature.astype(np.uint64) + (i << 56)) >> 64 - FEATURE_BITS
            )
        cells |= doc_idx.astype(np.uint32) << FEATURE_BITS
        cells = np.sort(cells, axis=None)
        run_offsets = find_run_offsets(cells)
        rows, columns = np.divmod(cells[run_offsets[:-1]], 1 << FEATURE_BITS)
        values = np.sqrt(np.diff(run_offsets) / np.diff(words.bounds)[rows])
        return cls(
            len(texts), rows.astype(np.uint16), columns, values.astype(np.float32)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.rows, self.values * weights[self.columns], self.height)
        return sums.astype(float, copy=False)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], 1 << FEATURE_BITS
        )


@dataclass(frozen=True)
class OrdinalModel:
    """Ascending `grades`, the ascending `thresholds` between them, and the shared `weights`."""

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray

    def latent(self, text: Column | str) -> Column:
        """Return the latent quality score of the full text, on the same scale as the thresholds."""
        weights = self.weights

        @arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            scores = [
                _FeatureMatrix.of(batch).times(weights)
                for batch in iter_text_slices(texts)
            ]
            return pa.array(np.concatenate(scores))

        # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter.
        return score_quality.asNondeterministic()(text)

    def at_least(self, latent: Column, grade: int) -> Column:
        """Return the probability of `grade` or higher, or 1 if the model was fit on no ratings."""
        num_lower = sum(known_grade < grade for known_grade in self.grades)
        if num_lower in (0, len(self.grades)):
            return lit(float(not num_lower))
        return 1 / (1 + exp(self.thresholds[num_lower - 1] - latent))

    def expected_grade(self, latent: Column) -> Column:
        """Return the probability-weighted mean grade, or null if fit on no ratings."""
        pairs = zip(self.grades, self.grades[1:], strict=False)
        min_grade = lit(self.grades[0] if self.grades else None).cast("double")
        return sum(
            ((high - low) * self.at_least(latent, high) for low, high in pairs),
            min_grade,
        )


def fit_quality(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    grade_col: str = "grade",
    limit: SampleLimit = SampleLimit(),
    ridge: float = 0.02,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> OrdinalModel:
    """Fit by penalized maximum likelihood on a sample of rated documents capped by `limit`.

    Grades are integers, and higher is better. They are sampled about equally, then reweighted to
    match their share of all ratings. See `sample_labelled_documents` for nulls and duplicates.
    """
    model = _fit(
        sample_labelled_documents(
            docs_df, ratings_df, grade_col, id_col, text_col, limit
        ),
        ridge,
    )
    release_unused_memory()
    return model


def _fit(sample: Sample, ridge: float) -> OrdinalModel:
    grades, ranks, counts = np.unique(
        sample.labels, return_inverse=True, return_counts=True
    )
    num_thresholds = len(grades) - 1
    if num_thresholds < 1:
        return OrdinalModel(
            tuple(grades.tolist()), (), np.zeros(1 << FEATURE_BITS, np.float32)
        )
    totals = np.array([sample.totals[grade] for grade in grades])
    sample_weights = (totals / totals.sum() * len(ranks) / counts)[ranks]
    batches = [_FeatureMatrix.of(texts) for texts in iter_text_slices(sample.texts)]
    batch_ends = np.cumsum([batch.height for batch in batches])

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        """Build ordered thresholds from an unconstrained first value and positive softplus gaps."""
        return np.cumsum([params[0], *np.logaddexp(0, params[1:num_thresholds])])

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[num_thresholds:]
        edges = np.array([-np.inf, *compute_thresholds(params), np.inf])
        latent = np.concatenate([batch.times(weights) for batch in batches])
        p_at_least = sigmoid(latent - edges[ranks])
        p_above = sigmoid(latent - edges[ranks + 1])
        likelihood = p_at_least - p_above + 1e-12
        lower_term, upper_term = (
            sample_weights * p * (1 - p) / likelihood for p in (p_at_least, p_above)
        )
        grad_edges = np.bincount(ranks, lower_term, num_thresholds + 2) - np.bincount(
            ranks + 1, upper_term, num_thresholds + 2
        )
        grad_gaps = np.cumsum(grad_edges[num_thresholds:0:-1])[::-1] * [
            1,
            *sigmoid(params[1:num_thresholds]),
        ]
        batch_grads = zip(
            batches, np.split(upper_term - lower_term, batch_ends[:-1]), strict=True
        )
        grad_weights = sum(
            (batch.transposed_times(grad) for batch, grad in batch_grads),
            ridge * weights,
        )
        penalty = ridge / 2 * weights @ weights
        return penalty - sample_weights @ np.log(likelihood), np.concatenate(
            [grad_gaps, grad_weights]
        )

    solution = minimize(
        compute_loss_and_grad, np.zeros(num_thresholds + (1 << FEATURE_BITS))
    )
    weights = solution[num_thresholds:].astype(np.float32)
    return OrdinalModel(
        tuple(grades.tolist()), tuple(compute_thresholds(solution).tolist()), weights
    )


def minimize(
    loss_fn: Callable, params: np.ndarray, max_iter: int = 60, history_size: int = 8
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. `loss_fn` must return the loss and its gradient."""
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(maxlen=history_size)
    loss, grad = loss_fn(params)
    scale = 1 / (np.linalg.norm(grad) + 1)
    for _ in range(max_iter):
        step, alphas = -grad, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(param_delta @ step / curvature)
            step -= alphas[-1] * grad_delta
        step *= scale
        for param_delta, grad_delta, curvature in history:
            step += (alphas.pop() - grad_delta @ step / curvature) * param_delta
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
            if np.abs(step).max() < 1e-9:
                return params
        grad_delta = trial[1] - grad
        if (curvature := step @ grad_delta) > 1e-12:
            history.append((step, grad_delta, curvature))
            scale = curvature / (grad_delta @ grad_delta)
        params, (loss, grad) = params + step, trial
    return params


def grade_documents(
    docs_df: DataFrame, model: OrdinalModel, min_grade: int, text_col: str = "text"
) -> DataFrame:
    """Add `expected_grade` and, for filtering, the `tail_probability` of `min_grade` or higher.

    Each row is graded independently on its full text, without a shuffle, so identical texts get
    identical grades. Null and blank texts have no features and a latent score of 0. Input columns
    are preserved unless they share a name with an added column. Empty input returns no rows.
    """
    latent = col("latent")
    graded_df = nest_columns(docs_df, latent=model.latent(text_col)).withColumns(
        {
            "expected_grade": model.expected_grade(latent),
            "tail_probability": model.at_least(latent, min_grade),
        }
    )
    return unnest_columns(graded_df, "expected_grade", "tail_probability")
