"""Streaming gauge statistics on small made-up arrival files."""

import datetime as dt
import os
import tempfile

from basinframe.streaming.gauge import (finalised_days, late_readings_per_day, run_gauge_stream,
                                        stream_daily_result)

SCHEMA = ("source_file string, measure_header string, state string, district string, station string, "
          "acquired_at string, reading string, latitude double, longitude double, received_at timestamp_ntz")
HEADER = "River Water Level Telemetry Hourly (meter)"


def _row(acq, reading, received, district="Alpha"):
    return ("Kerala_Riverlevel.csv", HEADER, "Kerala", district, "CWG-001-0001", acq, reading,
            None, None, received)


def _write(spark, rows, folder, stamp):
    path = os.path.join(folder, f"arrival-{stamp}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.utime(os.path.join(path, name), (1_700_000_000 + stamp, 1_700_000_000 + stamp))
            os.rename(os.path.join(path, name), os.path.join(folder, f"f{stamp:03d}.parquet"))


def test_late_readings_are_dropped_and_days_finalised(spark):
    from pyspark.sql.types import StructType
    schema = StructType.fromDDL(SCHEMA)
    root = tempfile.mkdtemp(prefix="gauge-stream-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    day = dt.datetime(2020, 7, 1)
    _write(spark, [_row("1-7-2020 8:00", "2.0", day + dt.timedelta(hours=1)),
                   _row("1-7-2020 9:00", " 4.0 ", day + dt.timedelta(hours=2)),
                   _row("1-7-2020 9:00", "NaN", day + dt.timedelta(hours=2))], src, 1)
    # Arrives on 3 July 00:00, exactly at the cutoff of 1 July: late.
    _write(spark, [_row("1-7-2020 10:00", "100.0", dt.datetime(2020, 7, 3)),
                   _row("2-7-2020 10:00", "5.0", dt.datetime(2020, 7, 3, 1))], src, 2)
    _write(spark, [_row("9-7-2020 10:00", "7.0", dt.datetime(2020, 7, 9, 11))], src, 3)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    result = run_gauge_stream(spark, src, schema, out, ckpt, max_files_per_trigger=1)
    got = {(r.date.isoformat()): (r.river_daily_mean, r.river_obs_count) for r in result.collect()}
    assert got == {"2020-07-01": (3.0, 2), "2020-07-02": (5.0, 1), "2020-07-09": (7.0, 1)}
    late = {r.date.isoformat(): r.late_readings for r in late_readings_per_day(spark, out).collect()}
    assert late == {"2020-07-01": 1}
    final = {r.date.isoformat() for r in finalised_days(spark, out).collect()}
    assert final == {"2020-07-01", "2020-07-02"}
    # A restart on the same checkpoints with no new files changes nothing.
    again = run_gauge_stream(spark, src, schema, out, ckpt, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, result.collect()))
    assert stream_daily_result(spark, out).count() == 3


def test_no_reading_is_lost_to_a_date_far_ahead_or_a_closed_day(spark):
    from pyspark.sql.types import StructType
    root = tempfile.mkdtemp(prefix="gauge-stream-")
    src = os.path.join(root, "src")
    os.makedirs(src)
    # Made-up readings; the one of 2030 has a wrong date.
    _write(spark, [_row("1-7-2020 8:00", "2.0", dt.datetime(2020, 7, 1, 9)),
                   _row("1-1-2030 8:00", "9.0", dt.datetime(2020, 7, 1, 10))], src, 1)
    for n, day in enumerate((3, 5, 7), 2):
        _write(spark, [_row(f"{day}-7-2020 8:00", "4.0", dt.datetime(2020, 7, day, 9))], src, n)
    _write(spark, [_row("1-7-2020 9:00", "100.0", dt.datetime(2020, 7, 9))], src, 5)
    out = os.path.join(root, "out")
    result = run_gauge_stream(spark, src, StructType.fromDDL(SCHEMA), out, os.path.join(root, "ckpt"), max_files_per_trigger=1)
    assert {r.date.isoformat(): r.river_daily_mean for r in result.collect()} == {
        "2020-07-01": 2.0, "2020-07-03": 4.0, "2020-07-05": 4.0, "2020-07-07": 4.0, "2030-01-01": 9.0}
    assert [(r.date.isoformat(), r.late_readings) for r in late_readings_per_day(spark, out).collect()] == [("2020-07-01", 1)]
    assert {r.date.isoformat() for r in finalised_days(spark, out).collect()} == {"2020-07-01", "2020-07-03", "2020-07-05", "2020-07-07"}
