"""Solve least squares from a Gram matrix, including when the features are collinear.

The Gram matrix covers the features, then the constant 1, then the target. Each column was offset by its
entry in ``shifts``, and the results are converted back to the original units.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# An eigenvalue below this fraction of the largest indicates collinearity, up to rounding error.
_COLLINEARITY_TOLERANCE = 1e-11

# A non-estimable row can pass one random check by chance, but is very unlikely to pass all of them.
NUM_ESTIMABILITY_CHECKS = 3


class Solution(NamedTuple):
    """A least-squares fit. Undefined statistics are NaN.

    Each of the ``checks`` has a weight per feature followed by a constant. It is a random null-space vector:
    adding it to the estimates and the intercept changes no fitted value, so a row's prediction is estimable
    only if the checks evaluate to 0 for that row.
    """

    train_rows: int
    rank: int
    residual_sd: float
    r_squared: float
    intercept: float
    estimates: np.ndarray
    checks: np.ndarray


def build_symmetric_matrix(
    i: np.ndarray, j: np.ndarray, totals: np.ndarray, size: int
) -> np.ndarray:
    """Build a symmetric matrix from the entries of its upper or lower triangle."""
    i = i.astype(np.int64)
    j = j.astype(np.int64)
    matrix = np.zeros((size, size))
    matrix[i, j] = matrix[j, i] = totals
    return matrix


def solve(gram: np.ndarray, shifts: np.ndarray, has_intercept: bool) -> Solution:
    """Return the least-squares solution with minimum norm after scaling the features."""
    num_rows = round(gram[-2, -2])
    scales = np.sqrt(np.diag(gram)[:-1])
    scales[-1] *= has_intercept
    active = np.flatnonzero(scales)
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[np.ix_(active, active)] / np.outer(scales[active], scales[active])
    )
    eigenvectors = eigenvectors / scales[active, None]
    is_nonzero = eigenvalues > _COLLINEARITY_TOLERANCE * eigenvalues.max(initial=0)
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]

    estimates = np.zeros(len(scales))
    estimates[active] = range_basis @ (
        gram[active, -1] @ range_basis / eigenvalues[is_nonzero]
    )
    checks = np.random.default_rng(0).standard_normal(
        (NUM_ESTIMABILITY_CHECKS, len(scales))
    )
    checks[:, active] = (
        checks[:, active[: null_basis.shape[1]]] @ null_basis.T * math.sqrt(num_rows)
    )
    checks[:, -1] = checks[:, -1] * has_intercept - checks @ shifts[:-1]

    rank = range_basis.shape[1]
    residual_ss = max(gram[-1, -1] - estimates @ gram[:-1, -1], 0.0)
    total_ss = gram[-1, -1] - has_intercept * gram[-2, -1] ** 2 / num_rows
    return Solution(
        train_rows=num_rows,
        rank=rank,
        residual_sd=(
            math.sqrt(residual_ss / (num_rows - rank)) if num_rows > rank else math.nan
        ),
        r_squared=(
            float(1 - residual_ss / total_ss)
            if total_ss > _COLLINEARITY_TOLERANCE * gram[-1, -1]
            else math.nan
        ),
        intercept=float(estimates[-1] + shifts[-1] - estimates @ shifts[:-1]),
        estimates=estimates[:-1],
        checks=checks,
    )


def solve_series(
    i: np.ndarray,
    j: np.ndarray,
    totals: np.ndarray,
    *,
    shifts: np.ndarray,
    has_intercept: bool,
) -> list[np.ndarray]:
    """Return one series' :class:`Solution` as a single row, with its checks flattened."""
    solution = solve(
        build_symmetric_matrix(i, j, totals, len(shifts)), shifts, has_intercept
    )
    return [
        np.array([field]) for field in solution._replace(checks=solution.checks.ravel())
    ]
