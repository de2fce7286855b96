"""Daily hydrological sequences around each flood event.

Each state's event year gets a fixed-length run of days starting a set number
of days before the event start.  The run is a small spine (events x days)
that meets the state-day rain and river table in one equi-join; days without
readings are 0, so every sequence has the same length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.operators.panel import event_calendar
from basinframe.operators.sizing import checked_broadcast

SEQUENCE_PRE_DAYS = 30
SEQUENCE_DAYS = 90
SEQUENCE_FEATURES = ("rain_mean", "rain_sum", "river_mean", "river_max")


def sequence_spine(events: DataFrame, pre_days: int = SEQUENCE_PRE_DAYS,
                   days: int = SEQUENCE_DAYS) -> DataFrame:
    """``(state, year, step, date)``: ``days`` days from ``pre_days`` before each event's start.

    A state and year listed more than once uses its last listed event.
    """
    ev = (event_calendar(events).groupBy("state", "year")
          .agg(F.max_by("start_date", "event_no").alias("start_date")))
    return ev.select("state", "year", F.posexplode(F.sequence(
        F.date_sub("start_date", pre_days), F.date_add("start_date", days - pre_days - 1))).alias("step", "date"))


def hydro_sequences(regional: DataFrame, events: DataFrame, pre_days: int = SEQUENCE_PRE_DAYS,
                    days: int = SEQUENCE_DAYS) -> DataFrame:
    """One row per state, event year and step with the day's rain and river figures, gaps 0."""
    spine = checked_broadcast(sequence_spine(events, pre_days, days))
    daily = regional.select("state", "date", *SEQUENCE_FEATURES)
    out = spine.join(daily, ["state", "date"], "left")
    return out.select("state", "year", F.col("step").cast("int").alias("step"), "date",
                      *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in SEQUENCE_FEATURES])


def sequence_totals(sequences: DataFrame) -> DataFrame:
    """Per state and year: sequence length, total rain and peak river reading."""
    return sequences.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("days"), F.sum("rain_sum").alias("rain_sum_total"),
        F.max("river_max").alias("river_max_peak"))
