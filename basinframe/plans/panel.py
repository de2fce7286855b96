"""Panel jobs: the labelled district-day table, its summaries and the yearly
event-phase figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.operators import events as ev
from basinframe.operators import hydro, panel, splits, summary
from basinframe.plans.hydrology import (RAIN_STANDARD_ROWS_SQL, RAINFALL_DAILY_SQL, RIVER_DAILY_SQL,
                                        RIVER_ROWS_SQL)
from basinframe.sources.folders import new_folder, stored
from basinframe.sources.hydro import rain_readings, river_readings
from basinframe.sources.tables import read_events, read_table


def _panel(spark: SparkSession, tables: str) -> DataFrame:
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="standard").rows
    river = river_readings(read_table(spark, tables, "gauge_readings")).rows
    return panel.build_panel(hydro.rainfall_daily(rain), hydro.river_daily(river),
                             read_events(spark, tables))


def build_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """The 30-column labelled district-day panel with rolling and lag features."""
    return _panel(spark, tables)


def state_year_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Panel rows, flood rows, districts, rain and river figures per state and year."""
    return summary.state_year_summary(_panel(spark, tables))


def missing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Share of missing values of every panel column."""
    return summary.missing_profile(_panel(spark, tables))


def event_contrast(spark: SparkSession, tables: str) -> DataFrame:
    """Rain and river figures on event days against other days, per state."""
    return summary.event_contrast(_panel(spark, tables))


def event_rain_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rain on event and non-event days side by side, per state."""
    return summary.event_rain_pivot(_panel(spark, tables))


def daily_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """Per state and day, mean district rain and the event flag."""
    return summary.daily_timeline(_panel(spark, tables))


def correlation_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pairwise Pearson correlations of the label, rain, rain sums and river levels."""
    return summary.correlation_matrix(_panel(spark, tables))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Panel rows per flood label and their share."""
    return summary.class_balance(_panel(spark, tables))


def split_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, flood rows and flood rate of the temporal train/test split, rolled up by split, state and year."""
    # The split looks for its test year first, so the labels are stored rather than computed twice.
    labels = stored(_panel(spark, tables).select("state", "year", "is_flood_event"), new_folder(spark, "labels"))
    split = splits.temporal_split(labels, "is_flood_event")
    return split.rollup("split", "state", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("is_flood_event").cast("bigint").alias("flood_rows"),
        F.avg(F.col("is_flood_event").cast("double")).alias("flood_rate"))


def rain_event_features(spark: SparkSession, tables: str) -> DataFrame:
    """Rain before, during and after each state's flood event, per event year."""
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="standard").rows
    return ev.rain_event_features(rain, read_events(spark, tables))


def river_event_features(spark: SparkSession, tables: str) -> DataFrame:
    """River levels before, during and after each state's flood event, per event year."""
    river = river_readings(read_table(spark, tables, "gauge_readings")).rows
    return ev.river_event_features(river, read_events(spark, tables))


# DuckDB restatements.

def _w(frame: str = "") -> str:
    return ("OVER (PARTITION BY state, district ORDER BY date, river_measure_type NULLS FIRST"
            + (f" {frame}" if frame else "") + ")")


def _rows(n: int) -> str:
    return _w(f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW")


_FEATURES = ",\n  ".join(
    [f"avg(rainfall_mm) {_rows(n)} AS rainfall_roll{n}_mean, sum(rainfall_mm) {_rows(n)} AS rainfall_roll{n}_sum"
     for n in (3, 7, 14)]
    + [f"lag(rainfall_mm, {k}) {_w()} AS rainfall_lag{k}" for k in (1, 3, 7)]
    + [f"lag({c}, 1) {_w()} AS {c}_lag1, avg({c}) {_rows(3)} AS {c}_roll3_mean"
       for c in ("river_daily_mean", "river_daily_max")])

BUILD_DATASET_SQL = f"""
WITH rain AS ({RAINFALL_DAILY_SQL}),
river AS ({RIVER_DAILY_SQL}),
ev AS (
  SELECT state, event_no, year, start_date, end_date,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS date
  FROM flood_events
),
evd AS (
  SELECT state, date, arg_max({{'y': year, 's': start_date, 'e': end_date}}, event_no) AS e
  FROM ev GROUP BY state, date
),
merged AS (
  SELECT r.state, r.district, r.date, r.rainfall_mm, v.river_measure_type, v.river_daily_mean,
         v.river_daily_max, v.river_daily_min, v.river_obs_count,
         coalesce(CAST(v.river_measure_type = 'river_discharge_m3s' AS INTEGER), 0) AS river_is_discharge
  FROM rain r LEFT JOIN river v ON r.state = v.state AND r.district = v.district AND r.date = v.date
),
labelled AS (
  SELECT m.*, CASE WHEN evd.e IS NULL THEN 0 ELSE 1 END AS is_flood_event,
         evd.e.y AS event_year, evd.e.s AS event_start, evd.e.e AS event_end
  FROM merged m LEFT JOIN evd ON m.state = evd.state AND m.date = evd.date
)
SELECT state, district, date, rainfall_mm, river_measure_type, river_daily_mean, river_daily_max,
  river_daily_min, river_obs_count, river_is_discharge, is_flood_event, event_year, event_start,
  event_end, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
  CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  {_FEATURES}
FROM labelled
"""

STATE_YEAR_SUMMARY_SQL = f"""
SELECT state, year, count(*) AS rows, CAST(sum(is_flood_event) AS BIGINT) AS flood_event_rows,
       count(DISTINCT district) AS districts, avg(rainfall_mm) AS avg_rainfall_mm,
       max(rainfall_mm) AS max_rainfall_mm, avg(river_daily_mean) AS avg_river_daily_mean
FROM ({BUILD_DATASET_SQL}) GROUP BY state, year
"""

_PANEL_COLUMNS = panel.PANEL_COLUMNS

MISSING_PROFILE_SQL = f"""
WITH p AS ({BUILD_DATASET_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, avg(CASE WHEN \"{c}\" IS NULL THEN 1.0 ELSE 0.0 END) AS missing_fraction FROM p"
    for c in _PANEL_COLUMNS)

EVENT_CONTRAST_SQL = f"""
SELECT state, is_flood_event, count(*) AS rows, avg(rainfall_mm) AS rainfall_mean,
       quantile_cont(rainfall_mm, 0.95) AS rainfall_p95, avg(river_daily_mean) AS river_mean
FROM ({BUILD_DATASET_SQL}) GROUP BY state, is_flood_event
"""

EVENT_RAIN_PIVOT_SQL = f"""
SELECT state, avg(CASE WHEN is_flood_event = 0 THEN rainfall_mm END) AS non_event_rainfall_mm,
       avg(CASE WHEN is_flood_event = 1 THEN rainfall_mm END) AS event_rainfall_mm
FROM ({BUILD_DATASET_SQL}) GROUP BY state
"""

DAILY_TIMELINE_SQL = f"""
SELECT state, date, avg(rainfall_mm) AS rainfall_mm, max(is_flood_event) AS is_flood_event
FROM ({BUILD_DATASET_SQL}) GROUP BY state, date
"""

_CORR = summary.CORRELATION_COLUMNS
CORRELATION_MATRIX_SQL = f"""
WITH p AS ({BUILD_DATASET_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"CASE WHEN isnan(corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))) THEN NULL "
    f"ELSE corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation "
    f"FROM p WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
    for a in _CORR for b in _CORR)

CLASS_BALANCE_SQL = f"""
SELECT is_flood_event AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS fraction
FROM ({BUILD_DATASET_SQL}) GROUP BY is_flood_event
"""

_EVENTS_SQL = """
SELECT state, year AS event_year, start_date, end_date,
       CAST(start_date - INTERVAL 30 DAY AS DATE) AS pre_start, CAST(end_date + INTERVAL 30 DAY AS DATE) AS post_end
FROM flood_events
"""

RAIN_EVENT_FEATURES_SQL = f"""
WITH rain AS (SELECT * FROM ({RAIN_STANDARD_ROWS_SQL})
              WHERE state IS NOT NULL AND district IS NOT NULL AND date IS NOT NULL AND rainfall_mm IS NOT NULL),
e AS ({_EVENTS_SQL}),
j AS (
  SELECT e.state, e.event_year, r.district, r.rainfall_mm AS v,
         r.date >= e.pre_start AND r.date < e.start_date AS pre,
         r.date >= e.start_date AND r.date <= e.end_date AS during,
         r.date > e.end_date AND r.date <= e.post_end AS post
  FROM rain r JOIN e ON r.state = e.state AND r.date >= e.pre_start AND r.date <= e.post_end
),
d AS (
  SELECT state, event_year, district, sum(v) FILTER (WHERE during) AS ev_sum
  FROM j GROUP BY ALL HAVING count(*) FILTER (WHERE during) > 0
),
f AS (
  SELECT state, event_year,
         avg(v) FILTER (WHERE pre) AS rain_pre30_mean, sum(v) FILTER (WHERE pre) AS rain_pre30_sum,
         avg(v) FILTER (WHERE during) AS rain_event_mean, sum(v) FILTER (WHERE during) AS rain_event_sum,
         max(v) FILTER (WHERE during) AS rain_event_max,
         avg(v) FILTER (WHERE post) AS rain_post30_mean, sum(v) FILTER (WHERE post) AS rain_post30_sum
  FROM j GROUP BY ALL
),
ds AS (SELECT state, event_year, avg(ev_sum) AS m, max(ev_sum) AS x FROM d GROUP BY ALL),
n AS (SELECT state, CAST(year(date) AS INTEGER) AS event_year, count(*) AS rain_rows FROM rain GROUP BY ALL)
SELECT e.state, e.event_year AS year,
  coalesce(rain_pre30_mean, 0.0) AS rain_pre30_mean, coalesce(rain_pre30_sum, 0.0) AS rain_pre30_sum,
  coalesce(rain_event_mean, 0.0) AS rain_event_mean, coalesce(rain_event_sum, 0.0) AS rain_event_sum,
  coalesce(rain_event_max, 0.0) AS rain_event_max, coalesce(rain_post30_mean, 0.0) AS rain_post30_mean,
  coalesce(rain_post30_sum, 0.0) AS rain_post30_sum, coalesce(ds.m, 0.0) AS rain_district_event_sum_mean,
  coalesce(ds.x, 0.0) AS rain_district_event_sum_max, coalesce(n.rain_rows, 0) AS rain_rows
FROM (SELECT DISTINCT state, event_year FROM e) e
LEFT JOIN f USING (state, event_year) LEFT JOIN ds USING (state, event_year) LEFT JOIN n USING (state, event_year)
"""

RIVER_EVENT_FEATURES_SQL = f"""
WITH river AS (SELECT * FROM ({RIVER_ROWS_SQL})
               WHERE state IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
                 AND river_measure_type = 'river_level_m'),
e AS ({_EVENTS_SQL}),
j AS (
  SELECT e.state, e.event_year, r.station, r.value AS v,
         r.ts >= CAST(e.pre_start AS TIMESTAMP) AND r.ts < CAST(e.start_date AS TIMESTAMP) AS pre,
         r.ts >= CAST(e.start_date AS TIMESTAMP) AND r.ts <= CAST(e.end_date + 1 AS TIMESTAMP) AS during,
         r.ts > CAST(e.end_date AS TIMESTAMP) AND r.ts <= CAST(e.post_end AS TIMESTAMP) AS post
  FROM river r JOIN e ON r.state = e.state
   AND r.ts >= CAST(e.pre_start AS TIMESTAMP) AND r.ts <= CAST(e.post_end AS TIMESTAMP)
),
s AS (
  SELECT state, event_year, station, max(v) FILTER (WHERE during) AS ev_max
  FROM j WHERE station IS NOT NULL GROUP BY ALL HAVING count(*) FILTER (WHERE during) > 0
),
f AS (
  SELECT state, event_year,
         avg(v) FILTER (WHERE pre) AS river_pre30_mean, max(v) FILTER (WHERE pre) AS river_pre30_max,
         avg(v) FILTER (WHERE during) AS river_event_mean, max(v) FILTER (WHERE during) AS river_event_max,
         avg(v) FILTER (WHERE post) AS river_post30_mean, max(v) FILTER (WHERE post) AS river_post30_max
  FROM j GROUP BY ALL
),
ss AS (SELECT state, event_year, avg(ev_max) AS m, max(ev_max) AS x, count(*) AS c FROM s GROUP BY ALL),
n AS (SELECT state, count(*) AS river_rows FROM river GROUP BY ALL)
SELECT e.state, e.event_year AS year,
  coalesce(river_pre30_mean, 0.0) AS river_pre30_mean, coalesce(river_pre30_max, 0.0) AS river_pre30_max,
  coalesce(river_event_mean, 0.0) AS river_event_mean, coalesce(river_event_max, 0.0) AS river_event_max,
  coalesce(river_post30_mean, 0.0) AS river_post30_mean, coalesce(river_post30_max, 0.0) AS river_post30_max,
  coalesce(ss.m, 0.0) AS river_station_event_max_mean, coalesce(ss.x, 0.0) AS river_station_event_max_max,
  coalesce(ss.c, 0) AS river_event_station_count, coalesce(n.river_rows, 0) AS river_rows
FROM (SELECT DISTINCT state, event_year FROM e) e
LEFT JOIN f USING (state, event_year) LEFT JOIN ss USING (state, event_year) LEFT JOIN n USING (state)
"""

SPLIT_SUMMARY_SQL = f"""
WITH d AS (SELECT * FROM ({BUILD_DATASET_SQL})),
years AS (SELECT year, count(DISTINCT is_flood_event) > 1 AS two FROM d GROUP BY year),
probe AS (SELECT coalesce(max(year) FILTER (WHERE two), max(year)) AS test_year FROM years),
s AS (
  SELECT d.*, CASE WHEN year >= test_year THEN 'test' ELSE 'train' END AS split
  FROM d CROSS JOIN probe
)
SELECT split, state, year, count(*) AS rows, CAST(sum(is_flood_event) AS BIGINT) AS flood_rows,
       avg(CAST(is_flood_event AS DOUBLE)) AS flood_rate
FROM s GROUP BY ROLLUP (split, state, year)
"""
