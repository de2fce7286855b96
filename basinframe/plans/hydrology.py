"""Hydrology jobs: daily district rainfall and river statistics, state-level
daily and yearly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import hydro, sequences
from basinframe.operators.reading_audit import judged_readings, reading_audit as count_outcomes, write_if_changed
from basinframe.plans import sql_parts as q
from basinframe.sources.folders import new_folder
from basinframe.sources.hydro import rain_readings, river_readings
from basinframe.sources.tables import read_events, read_table


def rainfall_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Mean rainfall per state, district and day from standard rain files."""
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="standard")
    return hydro.rainfall_daily(rain.rows)


def rainfall_daily_any_layout(spark: SparkSession, tables: str) -> DataFrame:
    """Daily district rainfall from every file whose date and rain columns are recognisable."""
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="any")
    return hydro.rainfall_daily(rain.rows)


def river_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Daily mean, max, min and count per state, district, day and measure type."""
    river = river_readings(read_table(spark, tables, "gauge_readings"))
    return hydro.river_daily(river.rows)


def regional_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per state and day: rain mean and total, river mean and max over raw readings."""
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="any", require_files=False)
    river = river_readings(read_table(spark, tables, "gauge_readings"))
    return hydro.regional_daily(rain.rows, river.rows)


def hydro_sequence(spark: SparkSession, tables: str) -> DataFrame:
    """90 daily rain and river figures per state and event year, from 30 days before the event."""
    return sequences.hydro_sequences(regional_daily(spark, tables), read_events(spark, tables))


def sequence_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Length, total rain and peak river reading of each event-year sequence."""
    return sequences.sequence_totals(hydro_sequence(spark, tables))


def yearly_numeric_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per state and year: mean, max, min and sample std of rain and river-level readings."""
    rain = rain_readings(read_table(spark, tables, "rain_reports"), layout="standard", require_files=False)
    river = river_readings(read_table(spark, tables, "gauge_readings"))
    return hydro.yearly_numeric_profile(rain.rows, river.rows)


def reading_audit(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Raw rain and river rows per file and outcome: used in the daily tables, or what is wrong with them.

    Rows that are not used go to the table ``root/quarantine``, which a run on
    the same rows leaves as it is.
    """
    judged = judged_readings(read_table(spark, tables, "rain_reports"), read_table(spark, tables, "gauge_readings"))
    write_if_changed(judged.where("outcome <> 'used'"), f"{root or new_folder(spark, 'readings')}/quarantine")
    return count_outcomes(judged)


# DuckDB restatements of the jobs above.

READING_AUDIT_SQL = r"""
WITH rain AS (
  SELECT 'rain' AS source, source_file, header, state, district,
         list_has_all(list_transform(string_split(header, ','), lambda n: trim(n, chr(9) || ' ')), ['State', 'District', 'Date', 'Avg_rainfall']) AS usable,
         regexp_full_match(obs_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(obs_date, '%Y-%m-%d') IS NOT NULL AS dated, rainfall AS value
  FROM rain_reports
),
river AS (
  SELECT 'river' AS source, source_file, measure_header AS header, state, district,
         ends_with(source_file, '_Riverlevel.csv') AND regexp_matches(lower(measure_header), 'river water level|discharge') AS usable,
         regexp_full_match(trim(acquired_at), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           AND try_strptime(trim(acquired_at), '%d-%m-%Y %H:%M') IS NOT NULL AS dated, reading AS value
  FROM gauge_readings
)
SELECT source, source_file, header,
       CASE WHEN NOT usable THEN 'file'
            WHEN replace(lower(trim(state, chr(9) || chr(10) || ' ')), '_', ' ') NOT IN ('kerala', 'assam', 'odisha', 'uttar pradesh', 'uttarpradesh')
              OR state IS NULL THEN 'state'
            WHEN district IS NULL THEN 'district' WHEN NOT coalesce(dated, false) THEN 'date'
            WHEN NOT coalesce(regexp_full_match(trim(value), '[+-]?[0-9]+([.][0-9]+)?'), false) THEN 'value' ELSE 'used' END AS outcome,
       count(*) AS row_count
FROM (FROM rain UNION ALL FROM river) GROUP BY ALL
"""

_RAIN_ROWS_SQL = """
WITH layouts AS (
  SELECT header, {names} AS names FROM (SELECT DISTINCT header FROM rain_reports)
), usable AS (
  SELECT header FROM layouts WHERE @COND@
)
SELECT {state} AS state, {district} AS district, {date} AS date, {value} AS rainfall_mm
FROM rain_reports WHERE header IN (SELECT header FROM usable)
""".format(names=q.NAMES_SQL, state=q.state("state"), district=q.district("district"),
           date=q.iso_date("obs_date"), value=q.decimal("rainfall"))

_STANDARD = ("list_contains(names, 'State') AND list_contains(names, 'District') "
             "AND list_contains(names, 'Date') AND list_contains(names, 'Avg_rainfall')")
_ANY = ("(list_contains(names, 'Date') OR len(list_filter(names, lambda n: lower(n) LIKE '%date%' "
        "OR lower(n) LIKE '%time%')) > 0) AND (list_contains(names, 'Avg_rainfall') OR "
        "len(list_filter(names, lambda n: lower(n) LIKE '%rain%')) > 0)")

RAIN_STANDARD_ROWS_SQL = _RAIN_ROWS_SQL.replace("@COND@", _STANDARD)
RAIN_ANY_ROWS_SQL = _RAIN_ROWS_SQL.replace("@COND@", _ANY)

_VALID_RAIN = ("state IS NOT NULL AND district IS NOT NULL AND date IS NOT NULL "
               "AND rainfall_mm IS NOT NULL")

RAINFALL_DAILY_SQL = f"""
SELECT state, district, date, avg(rainfall_mm) AS rainfall_mm
FROM ({RAIN_STANDARD_ROWS_SQL}) WHERE {_VALID_RAIN}
GROUP BY state, district, date
"""

RAINFALL_DAILY_ANY_LAYOUT_SQL = f"""
SELECT state, district, date, avg(rainfall_mm) AS rainfall_mm
FROM ({RAIN_ANY_ROWS_SQL}) WHERE {_VALID_RAIN}
GROUP BY state, district, date
"""

RIVER_ROWS_SQL = """
SELECT {state} AS state, {district} AS district, ts, CAST(ts AS DATE) AS date,
       river_measure_type, {value} AS value, received_at, station
FROM (
  SELECT *, {ts} AS ts,
    CASE WHEN contains(lower(measure_header), 'river water level') THEN 'river_level_m'
         WHEN contains(lower(measure_header), 'discharge') THEN 'river_discharge_m3s' END
      AS river_measure_type
  FROM gauge_readings WHERE suffix(source_file, '_Riverlevel.csv')
)
WHERE river_measure_type IS NOT NULL
""".format(state=q.state("state"), district=q.district("district"),
           value=q.decimal("reading"), ts=q.gauge_time("acquired_at"))

_VALID_RIVER = "state IS NOT NULL AND district IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL"

RIVER_DAILY_SQL = f"""
SELECT state, district, date, river_measure_type,
       avg(value) AS river_daily_mean, max(value) AS river_daily_max,
       min(value) AS river_daily_min, CAST(count(*) AS BIGINT) AS river_obs_count
FROM ({RIVER_ROWS_SQL}) WHERE {_VALID_RIVER}
GROUP BY state, district, date, river_measure_type
"""

REGIONAL_DAILY_SQL = f"""
WITH rain AS (
  SELECT state, date, avg(rainfall_mm) AS rain_mean, sum(rainfall_mm) AS rain_sum
  FROM ({RAIN_ANY_ROWS_SQL}) WHERE {_VALID_RAIN} GROUP BY state, date
), river_rows AS (
  SELECT * FROM ({RIVER_ROWS_SQL}) WHERE {_VALID_RIVER}
), level_states AS (
  SELECT DISTINCT state FROM river_rows WHERE river_measure_type = 'river_level_m'
), river AS (
  SELECT state, date, avg(value) AS river_mean, max(value) AS river_max
  FROM river_rows
  WHERE river_measure_type = 'river_level_m'
     OR (river_measure_type = 'river_discharge_m3s'
         AND state NOT IN (SELECT state FROM level_states))
  GROUP BY state, date
)
SELECT coalesce(rain.state, river.state) AS state, coalesce(rain.date, river.date) AS date,
       rain_mean, rain_sum, river_mean, river_max
FROM rain FULL OUTER JOIN river ON rain.state = river.state AND rain.date = river.date
"""

YEARLY_NUMERIC_PROFILE_SQL = f"""
WITH rain AS (
  SELECT state, CAST(year(date) AS INTEGER) AS year,
         avg(rainfall_mm) AS rain_value_mean, max(rainfall_mm) AS rain_value_max,
         min(rainfall_mm) AS rain_value_min, stddev_samp(rainfall_mm) AS rain_value_std
  FROM ({RAIN_STANDARD_ROWS_SQL}) WHERE {_VALID_RAIN} GROUP BY 1, 2
), river AS (
  SELECT state, CAST(year(date) AS INTEGER) AS year,
         avg(value) AS river_value_mean, max(value) AS river_value_max,
         min(value) AS river_value_min, stddev_samp(value) AS river_value_std
  FROM ({RIVER_ROWS_SQL}) WHERE {_VALID_RIVER} AND river_measure_type = 'river_level_m'
  GROUP BY 1, 2
)
SELECT coalesce(rain.state, river.state) AS state, coalesce(rain.year, river.year) AS year,
       rain_value_mean, rain_value_max, rain_value_min, rain_value_std,
       river_value_mean, river_value_max, river_value_min, river_value_std
FROM rain FULL OUTER JOIN river ON rain.state = river.state AND rain.year = river.year
"""

HYDRO_SEQUENCE_SQL = f"""
WITH ev AS (
  SELECT state, year, arg_max(start_date, event_no) AS start_date FROM flood_events GROUP BY state, year
), spine AS (
  SELECT state, year, CAST(step AS INTEGER) AS step,
         CAST(start_date - INTERVAL 30 DAY + step * INTERVAL 1 DAY AS DATE) AS date
  FROM ev, range(90) r(step)
), daily AS ({REGIONAL_DAILY_SQL})
SELECT s.state, s.year, s.step, s.date,
       coalesce(d.rain_mean, 0.0) AS rain_mean, coalesce(d.rain_sum, 0.0) AS rain_sum,
       coalesce(d.river_mean, 0.0) AS river_mean, coalesce(d.river_max, 0.0) AS river_max
FROM spine s LEFT JOIN daily d ON d.state = s.state AND d.date = s.date
"""

SEQUENCE_TOTALS_SQL = f"""
SELECT state, year, count(*) AS days, sum(rain_sum) AS rain_sum_total, max(river_max) AS river_max_peak
FROM ({HYDRO_SEQUENCE_SQL}) GROUP BY state, year
"""
