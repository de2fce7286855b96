"""Panel jobs against their DuckDB restatements."""

import os

import pytest

from basinframe.plans import panel as p
from tests.compare import assert_frames_match, duckdb_frame

CASES = [
    (p.build_dataset, p.BUILD_DATASET_SQL, ["state", "district", "date", "river_measure_type"]),
    (p.state_year_summary, p.STATE_YEAR_SUMMARY_SQL, ["state", "year"]),
    (p.missing_profile, p.MISSING_PROFILE_SQL, ["column"]),
    (p.event_contrast, p.EVENT_CONTRAST_SQL, ["state", "is_flood_event"]),
    (p.event_rain_pivot, p.EVENT_RAIN_PIVOT_SQL, ["state"]),
    (p.daily_timeline, p.DAILY_TIMELINE_SQL, ["state", "date"]),
    (p.correlation_matrix, p.CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    (p.class_balance, p.CLASS_BALANCE_SQL, ["label"]),
    (p.split_summary, p.SPLIT_SUMMARY_SQL, ["split", "state", "year"]),
    (p.rain_event_features, p.RAIN_EVENT_FEATURES_SQL, ["state", "year"]),
    (p.river_event_features, p.RIVER_EVENT_FEATURES_SQL, ["state", "year"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables_root, scale, job, sql, key):
    tables = os.path.join(tables_root, scale)
    assert_frames_match(job(spark, tables), duckdb_frame(tables, sql), key, rel=1e-6, abs_tol=1e-7)
