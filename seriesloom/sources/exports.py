"""Paths, schemas and readers for the input tables.

An input directory contains one Parquet file or directory per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, substring_index, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from seriesloom.sources.folders import join_path

_MEMBER_FIELDS = [
    StructField("member_id", LongType()),
    StructField("site_id", LongType()),
    StructField("member_rating", IntegerType()),
    StructField("optin_time", DateType()),
    StructField("confirm_time", DateType()),
    StructField("last_changed", DateType()),
    StructField("unsub_time", DateType()),
    StructField("country_code", StringType()),
    StructField("signup_source", StringType()),
    StructField("notes", StringType()),
]
_CHANGE_FIELDS = [
    StructField("change_id", LongType()),
    StructField("batch_no", IntegerType()),
    StructField("changed_at", TimestampNTZType()),
    StructField("is_deleted", BooleanType()),
]
_TRAFFIC_FIELDS = [
    StructField("site_id", LongType()),
    StructField("date_hour", StringType()),
    StructField("page_views", LongType()),
    StructField("organic_searches", LongType()),
    StructField("sessions", LongType()),
    StructField("received_at", TimestampNTZType()),
]
_REVENUE_FIELDS = [
    StructField("site_id", LongType()),
    StructField("purchased_at", DateType()),
    StructField("revenue", DoubleType()),
]
_EVENT_FIELDS = [
    StructField("event_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("user_id", LongType()),
    StructField("event_type", StringType()),
    StructField("value", DoubleType()),
]

SCHEMAS = {
    "optins": StructType(_MEMBER_FIELDS),
    "optin_changes": StructType([*_CHANGE_FIELDS, *_MEMBER_FIELDS]),
    "traffic_hourly": StructType(_TRAFFIC_FIELDS),
    "traffic_revisions": StructType(
        [StructField("revision_id", LongType()), *_TRAFFIC_FIELDS]
    ),
    "revenue_weekly": StructType(_REVENUE_FIELDS),
    "events": StructType(_EVENT_FIELDS),
}


class ExportSchemaError(ValueError):
    """Raised when a required export column is missing or has the wrong type."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the input directory."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table using its stored Parquet schema."""
    return spark.read.parquet(table_path(data_dir, table))


def read_export(
    spark: SparkSession, data_dir: str, table: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the given ``columns`` of an export (all by default), validating them against the expected schema."""
    df = read_table(spark, data_dir, table)
    expected_schema = SCHEMAS[table]
    columns = expected_schema.names if columns is None else columns
    actual_types = dict(df.dtypes)
    errors = [
        f"{name} is {actual_types.get(name, 'missing')}, but should be {expected_type}"
        for name in columns
        if actual_types.get(name)
        != (expected_type := expected_schema[name].dataType.simpleString())
    ]
    if errors:
        raise ExportSchemaError(f"{table}: {'; '.join(errors)}")
    return df.select(*columns)


def fingerprint_files(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Return a fingerprint that changes whenever any of the tables' files do, for use as a result's ``origin``.

    It is derived from file names, sizes and modification times, so file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load([table_path(data_dir, table) for table in tables])
    file_hash = xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
    file_count, checksum = files_df.agg(count("*"), F.hex(bit_xor(file_hash))).first()
    return f"{', '.join(tables)} in {file_count} files with signature {checksum}"
