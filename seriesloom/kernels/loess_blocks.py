"""The two stages of blockwise LOESS for long series: compressing a block, and fitting a tile."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from seriesloom.kernels.loess import LoessSmoother

# A local fit sums the values against polynomials of degree 11: 9 from the weight and 2 from the quadratic.
_NUM_NODES = 12


class BlockLayout(NamedTuple):
    """The partitioning of ``count`` points, each with ``neighbours`` neighbours, into blocks of ``size``.

    The index of the block where a point's neighbourhood starts is the number of ``handovers`` before its time.
    """

    count: int
    neighbours: int
    size: int
    handovers: Sequence[float]


def condense(
    times: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress a block to the times, masses and values of at most 12 points that give the same local fits.

    The points are the Gaussian quadrature nodes of the times (Golub and Welsch, 1969), with the least-squares
    polynomial evaluated at each. Unlike power sums, they lose no precision far from the block.
    """
    unique_times, inverse_indices, mass = np.unique(
        times, return_inverse=True, return_counts=True
    )
    means = np.bincount(inverse_indices, values) / mass
    if len(unique_times) <= _NUM_NODES:
        return unique_times, mass.astype(float), means

    centre = (unique_times[-1] + unique_times[0]) / 2
    radius = (unique_times[-1] - unique_times[0]) / 2
    scaled_times = (unique_times - centre) / radius
    basis = np.empty((_NUM_NODES, len(unique_times)))
    basis[0] = np.sqrt(mass / len(times))
    for degree in range(1, _NUM_NODES):
        lower_basis = basis[:degree]
        polynomial = scaled_times * basis[degree - 1]
        # The second pass reorthogonalizes to remove lower-degree components left by rounding error.
        for _ in range(2):
            polynomial -= lower_basis @ polynomial @ lower_basis
        basis[degree] = polynomial / np.linalg.norm(polynomial)
    nodes, eigenvectors = np.linalg.eigh(basis * scaled_times @ basis.T)
    sqrt_mass = np.sqrt(len(times)) * eigenvectors[0]
    projections = basis @ (np.sqrt(mass) * means) @ eigenvectors
    has_mass = sqrt_mass != 0
    return (
        centre + radius * np.clip(nodes[has_mass], -1, 1),
        sqrt_mass[has_mass] ** 2,
        projections[has_mass] / sqrt_mass[has_mass],
    )


def smooth_tile(
    times: np.ndarray,
    mass: np.ndarray,
    values: np.ndarray,
    indexes: np.ndarray,
    own_blocks: np.ndarray,
    start_blocks: np.ndarray,
    *,
    blocks: BlockLayout,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and trends of a tile's points, given its time-sorted inputs. Compressed points have no index."""
    raw_rows = np.flatnonzero(~np.isnan(indexes))
    start_block = int(start_blocks[0])
    indexes, raw_times = np.sort(indexes[raw_rows]).astype(np.int64), times[raw_rows]
    in_own_block = indexes // blocks.size == own_blocks[0]
    fit_points = np.flatnonzero(
        in_own_block & (np.searchsorted(blocks.handovers, raw_times) == start_block)
    )

    starts = np.arange(start_block * blocks.size, (start_block + 1) * blocks.size)
    starts = starts[starts + blocks.neighbours <= blocks.count]
    start_times, end_times = (
        raw_times[np.searchsorted(indexes, starts + offset)]
        for offset in (0, blocks.neighbours - 1)
    )
    nearest = np.searchsorted(
        start_times[:-1] + end_times[1:], 2 * raw_times[fit_points]
    )
    bandwidths = np.zeros_like(times)
    bandwidths[raw_rows[fit_points]] = np.maximum(
        raw_times[fit_points] - start_times[nearest],
        end_times[nearest] - raw_times[fit_points],
    )
    return (
        indexes[fit_points],
        LoessSmoother(times, bandwidths, mass)(values)[raw_rows[fit_points]],
    )
