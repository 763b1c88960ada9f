"""Apply a NumPy kernel to each aggregated series after Spark has partitioned and sorted the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from seriesloom.kernels.arrow import Kernel, apply_to_series


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    inputs: Sequence[Column],
    kernel: Kernel,
    outputs: Mapping[str, DataType],
    *,
    keep_rows: bool,
) -> DataFrame:
    """Call ``kernel`` on each series and return its equal-length result arrays as the ``outputs`` columns.

    The kernel receives ``inputs`` as float arrays sorted by the first input, with nulls as NaN. A column of
    equal-length arrays is converted to a matrix, and vice versa. With ``keep_rows``, the kernel returns one value
    per input row, which is appended to that row. Otherwise it returns any number of rows, which get the series' keys.
    """
    input_cols = [f"_input_{i}" for i in range(len(inputs))]
    passthrough_cols = (
        [name for name in df.columns if name not in outputs]
        if keep_rows
        else list(keys)
    )
    input_df = df.select(
        *passthrough_cols,
        *(column.alias(name) for name, column in zip(input_cols, inputs)),
    )
    partitioned_df = input_df.repartition(*keys) if keys else input_df.repartition(1)

    output_types = {
        **{name: df.schema[name].dataType for name in passthrough_cols},
        **outputs,
    }
    schema = StructType(
        [StructField(name, dtype) for name, dtype in output_types.items()]
    )
    map_batches = partial(
        apply_to_series,
        keys=list(keys),
        inputs=input_cols,
        kernel=kernel,
        outputs=list(outputs),
        keep_rows=keep_rows,
    )
    return partitioned_df.sortWithinPartitions(*keys, input_cols[0]).mapInArrow(
        map_batches, schema
    )
