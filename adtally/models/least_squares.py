"""Non-negative least squares (NNLS) for a small number of features."""

from __future__ import annotations

from itertools import product

import numpy as np

_RIDGE = 1e-10


def fit_nnls(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Return the NNLS coefficients given X'X and X'y. Leading axes are batch dimensions.

    The optimum is the unconstrained fit on some subset of the features, so this solves every
    subset and selects the best solution with no negative coefficients.
    """
    num_features = xty.shape[-1]
    subsets = np.array(list(product((0.0, 1.0), repeat=num_features)))
    regularized_gram = gram + np.eye(num_features) * _RIDGE * (gram + 1)
    lhs = regularized_gram[..., None, :, :] * subsets[:, :, None] * subsets[:, None, :]
    lhs = lhs + np.eye(num_features) * (1 - subsets)[:, None, :]
    rhs = xty[..., None, :] * subsets
    solutions = np.linalg.solve(lhs, rhs[..., None])[..., 0]
    explained_ss = np.where(
        (solutions >= 0).all(axis=-1), (solutions * rhs).sum(axis=-1), -np.inf
    )
    best_idx = explained_ss.argmax(axis=-1)
    return np.take_along_axis(solutions, best_idx[..., None, None], axis=-2)[..., 0, :]
