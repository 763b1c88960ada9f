"""Split sorted Arrow batches into series and apply a NumPy kernel to each.

Columns are converted once per batch rather than once per series, which reduces overhead for short series.
Arrow nulls are converted to NaN on input, and NaN to null on output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

Kernel = Callable[..., Sequence[np.ndarray]]


def apply_to_series(
    batches: Iterable[pa.RecordBatch],
    *,
    keys: Sequence[str],
    inputs: Sequence[str],
    kernel: Kernel,
    outputs: Sequence[str],
    keep_rows: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield the kernel's ``outputs`` appended to each series' non-input columns, or only to its keys."""
    for table, bounds in iter_complete_series(batches, keys):
        arrays = [_to_float_array(table[name].combine_chunks()) for name in inputs]
        results = [
            kernel(*(array[start:stop] for array in arrays))
            for start, stop in pairwise(bounds)
        ]
        passthrough = table.drop_columns(inputs)
        if not keep_rows:
            passthrough = passthrough.take(
                np.repeat(bounds[:-1], [len(result[0]) for result in results])
            )
        output_arrays = [
            _to_arrow_array(column) for column in map(np.concatenate, zip(*results))
        ]
        yield from pa.table(
            [*passthrough.columns, *output_arrays],
            names=[*passthrough.column_names, *outputs],
        ).to_batches()


def _to_arrow_array(column: np.ndarray) -> pa.Array:
    if column.ndim == 2:
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1) * column.shape[1],
            _to_arrow_array(column.ravel()),
        )
    return pa.array(column, mask=np.isnan(column))


def _to_float_array(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        values = _to_float_array(column.flatten())
        valid_rows = np.flatnonzero(column.is_valid())
        matrix = np.full((len(column), len(values) // max(len(valid_rows), 1)), np.nan)
        matrix[valid_rows] = values.reshape(len(valid_rows), matrix.shape[1])
        return matrix
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def iter_complete_series(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Yield tables that contain only complete series, each with the row offsets of its series boundaries."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts = _find_key_boundaries(table, keys)
        if starts:
            yield table.slice(0, starts[-1]), [0, *starts]
            table = table.slice(starts[-1])
        pending = table.to_batches()
    if num_rows := sum(batch.num_rows for batch in pending):
        yield pa.Table.from_batches(pending), [0, num_rows]


def _find_key_boundaries(table: pa.Table, keys: Sequence[str]) -> list[int]:
    """Return the indices of rows whose keys differ from the previous row's, using null-safe equality."""
    codes = (
        table[key].combine_chunks().dictionary_encode(null_encoding="encode").indices
        for key in keys
    )
    return (
        np.flatnonzero(np.any([np.diff(code.to_numpy()) for code in codes], axis=0)) + 1
    ).tolist()
