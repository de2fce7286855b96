"""Soil responses: flattening, newest-wins merge and the versioned cache."""

import datetime as dt
import os
import tempfile

import pytest

from basinframe.operators.soil import read_soil_cache, upsert_soil_cache
from basinframe.plans import soil
from basinframe.sources.soil import soil_rows
from tests.compare import assert_frames_match, duckdb_frame


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, tables_root, scale):
    tables = os.path.join(tables_root, scale)
    assert_frames_match(soil.soil_cache_upsert(spark, tables),
                        duckdb_frame(tables, soil.SOIL_CACHE_UPSERT_SQL), ["state", "date"])


def _responses(spark, items):
    schema = "response_id long, state string, requested_at timestamp_ntz, payload string"
    return spark.createDataFrame(items, schema)


def test_newest_response_wins_and_rerun_is_stable(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    old = ('{"daily": {"time": ["2020-01-01", "2020-01-02"], '
           '"soil_moisture_0_to_7cm_mean": [0.1, null], "soil_moisture_7_to_28cm_mean": [0.2, 0.3]}}')
    new = ('{"daily": {"time": ["2020-01-02", "2020-01-03"], '
           '"soil_moisture_0_to_7cm_mean": [0.5, 0.6]}}')
    error = '{"error": true, "reason": "out of range"}'
    first = _responses(spark, [(1, "Kerala", t1, old), (3, "Kerala", t1, error)])
    second = _responses(spark, [(2, "Kerala", t2, new), (2, "Kerala", t2, new)])
    root = "file:" + tempfile.mkdtemp(prefix="soil-cache-")
    flat = soil_rows(first)
    assert [r.response_id for r in flat.skipped.collect()] == [3]
    p1, wrote1 = upsert_soil_cache(spark, flat.rows, root)
    p2, wrote2 = upsert_soil_cache(spark, soil_rows(second).rows, root)
    p3, wrote3 = upsert_soil_cache(spark, soil_rows(second).rows, root)
    assert wrote1 and wrote2 and not wrote3 and p3 == p2
    got = {(r.date.isoformat()): (r.soil_moisture_0_7cm, r.soil_moisture_7_28cm)
           for r in read_soil_cache(spark, root).collect()}
    assert got == {"2020-01-01": (0.1, 0.2), "2020-01-02": (0.5, None), "2020-01-03": (0.6, None)}
