"""Compute the partial sums of a periodogram for one block of a series."""

from __future__ import annotations

import numpy as np

_STEPS_PER_ROW = 64


def fourier_basis(steps: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Return ``cos + i * sin`` indexed by ``[step, period]``. Steps are first reduced modulo the period, which is exact."""
    return np.exp(2j * np.pi * (steps[:, None] % periods) / periods)


def row_fourier_basis(periods: np.ndarray) -> np.ndarray:
    """Precompute the lookup ``table`` for :func:`harmonic_sums`."""
    return fourier_basis(np.arange(_STEPS_PER_ROW), periods)


def harmonic_sums(
    steps: np.ndarray, values: np.ndarray, *, periods: np.ndarray, table: np.ndarray
) -> list[np.ndarray]:
    """Return each period with the values' count, mean, sum of squared deviations, min and max, three sums and a phase.

    The sums, each split into cosine and sine parts, are of the basis times the deviations, the basis, and the basis
    at twice the angle. The phase is twice the step modulo the period if that is the same for all steps, otherwise -1.

    The steps are arranged in a grid. The basis at a step is the basis at its row start times that at its column, so
    the sums are matrix products that need one sine evaluation per row instead of one per observation.
    """
    steps = steps.astype(np.int64)
    deviations = values - values.mean()
    rows, row_indices = np.unique(steps // _STEPS_PER_ROW, return_inverse=True)
    cell_indices = row_indices * _STEPS_PER_ROW + steps % _STEPS_PER_ROW
    row_start_basis = fourier_basis(rows * _STEPS_PER_ROW, periods)

    def sum_harmonic(
        weights: np.ndarray | None, power: int
    ) -> tuple[np.ndarray, np.ndarray]:
        grid = (
            np.bincount(cell_indices, weights, len(rows) * _STEPS_PER_ROW)
            .reshape(-1, _STEPS_PER_ROW)
            .astype(float)
        )
        total = (
            (grid @ (table**power).view(float)).view(complex) * row_start_basis**power
        ).sum(axis=0)
        return total.real, total.imag

    spacing = np.gcd.reduce(steps - steps[0])
    phases = np.where(2 * spacing % periods == 0, 2 * steps[0] % periods, -1)
    summary = (
        len(values),
        values.mean(),
        deviations @ deviations,
        values.min(),
        values.max(),
    )
    sums = (
        *sum_harmonic(deviations, 1),
        *sum_harmonic(None, 1),
        *sum_harmonic(None, 2),
    )
    return [periods, *(np.full(len(periods), stat) for stat in summary), *sums, phases]
