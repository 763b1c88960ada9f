"""Write each site's daily opt-ins with one feature column per holiday in the user-defined calendars.

In the output directory, ``holiday_signature`` is the wide feature table, and ``holiday_columns`` maps
each ``column_name`` to its ``holiday_name``. Both are plain Parquet.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from seriesloom.operators.holiday_flags import (
    custom_holiday_columns,
    custom_holiday_signature,
)
from seriesloom.plans.prepare import (
    SITE_KEYS,
    count_optins,
    pad_optins,
    with_calendar_code,
)
from seriesloom.session import setting
from seriesloom.sources.exports import fingerprint_files, read_export, read_table
from seriesloom.sources.folders import join_path, write_once

_COLUMN_MAPPING_SCHEMA = pa.schema(
    {"position": pa.int32(), "holiday_name": pa.string(), "column_name": pa.string()}
)

# Whole-stage codegen emits a single method for up to this many columns; wider operators are split into several.
# At about 50 flags or more, a single method would be too large to JIT-compile and would be interpreted for every row.
_CODEGEN_MAX_FIELDS = 40
_CODEGEN_MAX_FIELDS_KEY = "spark.sql.codegen.maxFields"


def publish_holiday_signature(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    """Write gap-filled daily opt-ins with a 0/1 column per holiday name, unless already published for these inputs."""
    fingerprint = fingerprint_files(
        spark, data_dir, "optins", "sites", "holiday_calendars"
    )
    calendars = read_table(spark, data_dir, "holiday_calendars")
    columns = custom_holiday_columns(calendars)
    mapping = pa.table(
        [range(1, len(columns) + 1), list(columns), list(columns.values())],
        schema=_COLUMN_MAPPING_SCHEMA,
    )
    write_once(
        spark.createDataFrame(mapping).coalesce(1),
        join_path(output_dir, "holiday_columns"),
        origin=fingerprint,
    )

    daily_df = pad_optins(
        count_optins(read_export(spark, data_dir, "optins", [*SITE_KEYS, "optin_time"]))
    )
    with_calendar_df = with_calendar_code(
        daily_df, read_table(spark, data_dir, "sites")
    )
    features_df = custom_holiday_signature(with_calendar_df, calendars, columns)
    with setting(
        spark,
        _CODEGEN_MAX_FIELDS_KEY,
        min(_CODEGEN_MAX_FIELDS, int(spark.conf.get(_CODEGEN_MAX_FIELDS_KEY))),
    ):
        write_once(
            features_df.drop("calendar_code"),
            join_path(output_dir, "holiday_signature"),
            origin=fingerprint,
        )


def read_holiday_signature(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, dict[str | None, str]]:
    """Return the feature table and a mapping from holiday name to column name, in column order."""
    mapping = sorted(
        spark.read.parquet(join_path(output_dir, "holiday_columns")).collect()
    )
    return spark.read.parquet(join_path(output_dir, "holiday_signature")), {
        name: column for _, name, column in mapping
    }
