"""Bucket series with random-hyperplane locality-sensitive hashing (LSH) and correlate the candidates.

Series are sparse: ``steps`` holds the ascending indices of the populated steps on a shared time grid, and
``values`` holds their values. All other steps are 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seriesloom.kernels.arrow import iter_complete_series

PACKED_SCHEMA = "present binary, levels array<double>, codes binary"


def pack(batches: Iterable[pa.RecordBatch], *, length: int) -> Iterator[pa.RecordBatch]:
    """Losslessly compress each ``series`` with dictionary encoding, making it several times smaller.

    ``present`` is a bitmap of the populated steps, ``levels`` holds the distinct values, and ``codes`` holds
    each value's index into ``levels``, bit-packed at the minimum width.
    """

    def pack_series(
        steps: pa.ListScalar, values: pa.ListScalar
    ) -> tuple[bytes, np.ndarray, bytes]:
        present = np.zeros(length, bool)
        present[steps.values.to_numpy()] = True
        levels, codes = np.unique(values.values.to_numpy(), return_inverse=True)
        bits = codes[:, None] >> np.arange((len(levels) - 1).bit_length()) & 1
        return (
            np.packbits(present).tobytes(),
            levels,
            np.packbits(bits, bitorder="little").tobytes(),
        )

    for batch in filter(len, batches):
        present, levels, codes = map(
            pa.array, zip(*map(pack_series, batch["steps"], batch["values"]))
        )
        yield pa.record_batch(
            {
                "series": batch["series"],
                "present": present,
                "levels": levels,
                "codes": codes,
            }
        )


def sketch(
    batches: Iterable[pa.RecordBatch],
    *,
    length: int,
    bands: int,
    bits: int,
    seed: int,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one LSH ``bucket`` per ``series`` and band: the band index followed by one sign bit per hyperplane."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            chunk = batch.slice(start, max_rows)
            unit_vectors = _center_and_normalize(_to_dense_matrix(chunk, length))
            for band in range(bands):
                sign_bits = (
                    unit_vectors
                    @ np.random.default_rng([seed, band]).standard_normal(
                        (length, bits)
                    )
                    > 0
                )
                buckets = (band << bits) + sign_bits @ (1 << np.arange(bits))
                yield pa.record_batch({"series": chunk["series"], "bucket": buckets})


def best_in_tiles(
    batches: Iterable[pa.RecordBatch],
    *,
    tile: Sequence[str],
    length: int,
    top: int,
    least: float,
    max_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``top`` of each packed series' best matches per tile, with a correlation of at least ``least``."""
    for table, offsets in iter_complete_series(batches, tile):
        table = table.combine_chunks()
        matches = []
        unpacked_stop = 0
        for start, stop in pairwise(offsets):
            # Most tiles are small, so unpack several at once.
            if stop > unpacked_stop:
                unpacked_start = start
                unpacked_stop = max(stop, start + max_rows)
                unpacked = _center_and_normalize(
                    _unpack(table.slice(start, unpacked_stop - start), length)
                )
            unit_vectors = unpacked[start - unpacked_start : stop - unpacked_start]
            correlations = np.minimum(unit_vectors @ unit_vectors.T, 1)
            np.fill_diagonal(correlations, -1)
            top_idx = np.argsort(-correlations, axis=1, kind="stable")[:, :top]
            rows, ranks = np.nonzero(
                np.take_along_axis(correlations, top_idx, axis=1) >= least
            )
            matches.append(
                (
                    start + rows,
                    start + top_idx[rows, ranks],
                    correlations[rows, top_idx[rows, ranks]],
                )
            )
        rows, other_rows, correlations = map(np.concatenate, zip(*matches))
        pairs = {
            "series": table["series"].take(rows),
            "other": table["series"].take(other_rows),
        }
        yield from pa.table({**pairs, "correlation": correlations}).to_batches()


def _to_dense_matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Convert sparse series to a dense matrix with one row per series and one column per step."""
    rows = np.repeat(
        np.arange(len(batch)), pc.list_value_length(batch["steps"]).to_numpy()
    )
    matrix = np.zeros((len(batch), length))
    matrix[rows, pc.list_flatten(batch["steps"]).to_numpy()] = pc.list_flatten(
        batch["values"]
    ).to_numpy()
    return matrix


def _unpack(packed: pa.Table, length: int) -> np.ndarray:
    """Decode the output of :func:`pack` into the same layout as :func:`_to_dense_matrix`."""
    masks, codes = (b"".join(packed[name].to_pylist()) for name in ("present", "codes"))
    present = np.unpackbits(
        np.frombuffer(masks, np.uint8).reshape(len(packed), -1), axis=1, count=length
    ).view(bool)
    counts = present.sum(axis=1)
    level_counts = pc.list_value_length(packed["levels"]).to_numpy()

    def repeat_row_offsets(sizes: np.ndarray) -> np.ndarray:
        return np.repeat(np.cumsum(sizes) - sizes, counts)

    bit_widths = np.repeat(np.frexp(level_counts - 1)[1].astype(np.int64), counts)
    positions = np.arange(len(bit_widths)) - repeat_row_offsets(counts)
    bit_offsets = (
        8 * repeat_row_offsets(pc.binary_length(packed["codes"]).to_numpy())
        + positions * bit_widths
    )
    word_at_byte = np.ndarray(len(codes) + 1, "<i8", codes + bytes(8), strides=1)
    level_idx = (
        word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << bit_widths) - 1
    )
    matrix = np.zeros(present.shape)
    matrix[present] = pc.list_flatten(packed["levels"]).to_numpy()[
        repeat_row_offsets(level_counts) + level_idx
    ]
    return matrix


def _center_and_normalize(matrix: np.ndarray) -> np.ndarray:
    """Center each row and scale it to unit norm, so that dot products equal Pearson correlations."""
    matrix -= matrix.mean(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
