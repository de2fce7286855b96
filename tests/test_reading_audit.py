"""Account of raw readings against its statement and the daily tables."""

import pytest
from pyspark.sql import functions as F

from basinframe.operators.reading_audit import judged_readings, write_if_changed
from basinframe.plans import hydrology
from basinframe.sources.tables import read_table
from tests.compare import assert_frames_match, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_audit_matches_its_statement_and_the_daily_table(spark, tables_root, scale):
    tables = f"{tables_root}/{scale}"
    audit = hydrology.reading_audit(spark, tables)
    assert_frames_match(audit, duckdb_frame(tables, hydrology.READING_AUDIT_SQL), ["source", "source_file", "header", "outcome"])
    used = audit.where("source = 'river' and outcome = 'used'").agg(F.sum("row_count")).first()[0]
    assert used == hydrology.river_daily(spark, tables).agg(F.sum("river_obs_count")).first()[0]


def test_same_rows_leave_the_quarantine_as_it_is(spark, tables_root, tmp_path):
    tables, path = f"{tables_root}/sf0.001", f"{tmp_path}/quarantine"
    bad = judged_readings(read_table(spark, tables, "rain_reports"), read_table(spark, tables, "gauge_readings")).where("outcome <> 'used'")
    assert write_if_changed(bad, path)
    files = spark.read.parquet(path).inputFiles()
    assert not write_if_changed(bad.repartition(3), path) and spark.read.parquet(path).inputFiles() == files
    assert write_if_changed(bad.union(bad.limit(1)), path) and spark.read.parquet(path).count() == bad.count() + 1
