"""Hydrology jobs against their DuckDB restatements on stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from basinframe.plans import hydrology as h
from tests.compare import assert_frames_match, duckdb_frame

CASES = [
    (h.rainfall_daily, h.RAINFALL_DAILY_SQL, ["state", "district", "date"]),
    (h.rainfall_daily_any_layout, h.RAINFALL_DAILY_ANY_LAYOUT_SQL, ["state", "district", "date"]),
    (h.river_daily, h.RIVER_DAILY_SQL, ["state", "district", "date", "river_measure_type"]),
    (h.regional_daily, h.REGIONAL_DAILY_SQL, ["state", "date"]),
    (h.yearly_numeric_profile, h.YEARLY_NUMERIC_PROFILE_SQL, ["state", "year"]),
    (h.hydro_sequence, h.HYDRO_SEQUENCE_SQL, ["state", "year", "step"]),
    (h.sequence_totals, h.SEQUENCE_TOTALS_SQL, ["state", "year"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables_root, scale, job, sql, key):
    tables = os.path.join(tables_root, scale)
    assert_frames_match(job(spark, tables), duckdb_frame(tables, sql), key)


@pytest.mark.parametrize("job", [h.regional_daily, h.yearly_numeric_profile])
def test_river_readings_remain_without_a_usable_rain_file(spark, tables_root, tmp_path, job):
    stored = os.path.join(tables_root, "sf0.001")
    # The header is made up for the test.
    (spark.read.parquet(f"{stored}/rain_reports.parquet").withColumn("header", F.lit("note,remark"))
     .write.parquet(f"{tmp_path}/rain_reports.parquet"))
    spark.read.parquet(f"{stored}/gauge_readings.parquet").write.parquet(f"{tmp_path}/gauge_readings.parquet")
    assert job(spark, str(tmp_path)).count() > 0
