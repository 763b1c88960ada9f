"""Tests for batch jobs under interruption, reruns and out-of-order input."""

import pytest
from seriesloom.jobs import build, loads, members
from seriesloom.plans.combined import joined_log_features
from seriesloom.sources.exports import ExportSchemaError
from tests.awkward import write_table


def test_invalid_export_schema_fails_build_before_any_write(spark, tmp_path):
    for name in ("optins", "traffic_hourly"):
        write_table(tmp_path, name, [])
    spark.sql("SELECT 1L AS site_id, '9.5' AS revenue").write.parquet(
        str(tmp_path / "revenue_weekly.parquet")
    )
    with pytest.raises(
        ExportSchemaError, match="purchased_at is missing.*revenue is string"
    ):
        build.build_series(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(members, "_SHARD_BYTES", 1)
