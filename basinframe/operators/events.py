"""Yearly rain and river figures around each flood event's phases.

Phases: *pre* is the 30 days before the event start, *event* the event
itself, *post* the 30 days after its end.  River timestamps use an event phase
running to midnight after the last day, so it overlaps *post* on that day.

Readings meet events through a range join expressed as an equi-join: each
event is listed once per calendar year its phases touch, readings join on
``(state, year)`` of their own date, and the phase condition is then checked
on the few matching events.  The event table is tiny and broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.operators.panel import event_calendar
from basinframe.operators.sizing import checked_broadcast
from basinframe.sources.hydro import LEVEL

PHASE_DAYS = 30


def _event_buckets(events: DataFrame, days: int = PHASE_DAYS) -> DataFrame:
    ev = event_calendar(events).select(
        "state", F.col("year").alias("event_year"), "start_date", "end_date",
        F.date_sub("start_date", days).alias("pre_start"), F.date_add("end_date", days).alias("post_end"))
    return ev.withColumn("bucket", F.explode(F.sequence(F.year("pre_start"), F.year("post_end"))))


def _with_events(readings: DataFrame, when: str, events: DataFrame) -> DataFrame:
    buckets = checked_broadcast(_event_buckets(events))
    return (readings.withColumn("bucket", F.year(F.col(when)))
            .join(buckets, ["state", "bucket"]))


def rain_event_features(rain: DataFrame, events: DataFrame) -> DataFrame:
    """Ten rain figures per state and event year; missing figures are 0."""
    j = _with_events(rain, "date", events)
    d, v = F.col("date"), F.col("rainfall_mm")
    pre = (d >= F.col("pre_start")) & (d < F.col("start_date"))
    during = (d >= F.col("start_date")) & (d <= F.col("end_date"))
    post = (d > F.col("end_date")) & (d <= F.col("post_end"))
    phased = j.filter(pre | during | post)
    per_district = phased.groupBy("state", "event_year", "district").agg(
        F.sum(F.when(pre, v)).alias("pre_sum"), F.count(F.when(pre, v)).alias("pre_n"),
        F.sum(F.when(during, v)).alias("ev_sum"), F.count(F.when(during, v)).alias("ev_n"),
        F.max(F.when(during, v)).alias("ev_max"),
        F.sum(F.when(post, v)).alias("post_sum"), F.count(F.when(post, v)).alias("post_n"))
    per_event = per_district.groupBy("state", "event_year").agg(
        (F.sum("pre_sum") / F.sum("pre_n")).alias("rain_pre30_mean"),
        F.sum("pre_sum").alias("rain_pre30_sum"),
        (F.sum("ev_sum") / F.sum("ev_n")).alias("rain_event_mean"),
        F.sum("ev_sum").alias("rain_event_sum"),
        F.max("ev_max").alias("rain_event_max"),
        (F.sum("post_sum") / F.sum("post_n")).alias("rain_post30_mean"),
        F.sum("post_sum").alias("rain_post30_sum"),
        F.avg(F.when(F.col("ev_n") > 0, F.col("ev_sum"))).alias("rain_district_event_sum_mean"),
        F.max(F.when(F.col("ev_n") > 0, F.col("ev_sum"))).alias("rain_district_event_sum_max"))
    rows = rain.groupBy("state", F.year("date").alias("event_year")).agg(
        F.count(F.lit(1)).alias("rain_rows"))
    keys = event_calendar(events).select("state", F.col("year").alias("event_year")).distinct()
    out = keys.join(per_event, ["state", "event_year"], "left").join(rows, ["state", "event_year"], "left")
    figures = [c for c in out.columns if c not in ("state", "event_year")]
    return (out.fillna(0.0, subset=[c for c in figures if c != "rain_rows"])
            .fillna(0, subset=["rain_rows"])
            .withColumnRenamed("event_year", "year"))


def river_event_features(river: DataFrame, events: DataFrame) -> DataFrame:
    """Ten river-level figures per state and event year; missing figures are 0.

    ``river_rows`` counts every level reading of the state, whatever its year.
    """
    level = river.filter(F.col("river_measure_type") == LEVEL)
    j = _with_events(level, "acquired_at", events)
    t, v = F.col("acquired_at"), F.col("value")
    start = F.to_timestamp("start_date").cast("timestamp_ntz")
    end = F.to_timestamp("end_date").cast("timestamp_ntz")
    pre = (t >= F.to_timestamp("pre_start").cast("timestamp_ntz")) & (t < start)
    during = (t >= start) & (t <= F.to_timestamp(F.date_add("end_date", 1)).cast("timestamp_ntz"))
    post = (t > end) & (t <= F.to_timestamp("post_end").cast("timestamp_ntz"))
    phased = j.filter(pre | during | post)
    per_station = phased.groupBy("state", "event_year", "station").agg(
        F.sum(F.when(pre, v)).alias("pre_sum"), F.count(F.when(pre, v)).alias("pre_n"),
        F.max(F.when(pre, v)).alias("pre_max"),
        F.sum(F.when(during, v)).alias("ev_sum"), F.count(F.when(during, v)).alias("ev_n"),
        F.max(F.when(during, v)).alias("ev_max"),
        F.sum(F.when(post, v)).alias("post_sum"), F.count(F.when(post, v)).alias("post_n"),
        F.max(F.when(post, v)).alias("post_max"))
    has_station = F.col("station").isNotNull() & (F.col("ev_n") > 0)
    per_event = per_station.groupBy("state", "event_year").agg(
        (F.sum("pre_sum") / F.sum("pre_n")).alias("river_pre30_mean"), F.max("pre_max").alias("river_pre30_max"),
        (F.sum("ev_sum") / F.sum("ev_n")).alias("river_event_mean"), F.max("ev_max").alias("river_event_max"),
        (F.sum("post_sum") / F.sum("post_n")).alias("river_post30_mean"),
        F.max("post_max").alias("river_post30_max"),
        F.avg(F.when(has_station, F.col("ev_max"))).alias("river_station_event_max_mean"),
        F.max(F.when(has_station, F.col("ev_max"))).alias("river_station_event_max_max"),
        F.count(F.when(has_station, F.lit(1))).alias("river_event_station_count"))
    rows = level.groupBy("state").agg(F.count(F.lit(1)).alias("river_rows"))
    keys = event_calendar(events).select("state", F.col("year").alias("event_year")).distinct()
    out = keys.join(per_event, ["state", "event_year"], "left").join(rows, ["state"], "left")
    counts = ["river_event_station_count", "river_rows"]
    figures = [c for c in out.columns if c not in ("state", "event_year") and c not in counts]
    return (out.fillna(0.0, subset=figures).fillna(0, subset=counts)
            .withColumnRenamed("event_year", "year"))
