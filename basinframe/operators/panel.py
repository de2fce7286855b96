"""The labelled district-day panel: daily rain joined to daily river statistics,
flood-event labels, calendar fields, and rolling and lag features.

The plan aggregates readings before anything is joined (partial aggregates
are what cross the network), attaches the event calendar by a size-checked
broadcast, and computes every rolling and lag feature over one window
specification, so Spark sorts each district's series once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.sizing import checked_broadcast
from basinframe.sources.hydro import DISCHARGE

ROLL_WINDOWS = (3, 7, 14)
RAIN_LAGS = (1, 3, 7)
RIVER_FEATURE_COLUMNS = ("river_daily_mean", "river_daily_max")

PANEL_COLUMNS = [
    "state", "district", "date", "rainfall_mm", "river_measure_type", "river_daily_mean",
    "river_daily_max", "river_daily_min", "river_obs_count", "river_is_discharge",
    "is_flood_event", "event_year", "event_start", "event_end", "year", "month", "day_of_year",
    *[f"rainfall_roll{w}_{s}" for w in ROLL_WINDOWS for s in ("mean", "sum")],
    *[f"rainfall_lag{k}" for k in RAIN_LAGS],
    *[f"{c}_{s}" for c in RIVER_FEATURE_COLUMNS for s in ("lag1", "roll3_mean")],
]


def event_calendar(events: DataFrame) -> DataFrame:
    """Typed event dimension ``(event_no, state, year, start_date, end_date)``, both ends inclusive."""
    return events.select(F.col("event_no").cast("long"), "state", F.col("year").cast("int"),
                         F.col("start_date").cast("date"), F.col("end_date").cast("date"))


def event_days(events: DataFrame) -> DataFrame:
    """One row per state and day inside an event; when events overlap the last listed wins."""
    days = event_calendar(events).select(
        "state", "event_no", "year", "start_date", "end_date",
        F.explode(F.sequence("start_date", "end_date")).alias("date"))
    last = F.max_by(F.struct("year", "start_date", "end_date"), "event_no")
    return (days.groupBy("state", "date").agg(last.alias("e"))
            .select("state", "date", F.col("e.year").alias("event_year"),
                    F.col("e.start_date").alias("event_start"), F.col("e.end_date").alias("event_end")))


def add_event_labels(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_flood_event, event_year, event_start, event_end``; never duplicates a row."""
    labelled = df.join(checked_broadcast(event_days(events)), ["state", "date"], "left")
    return labelled.withColumn("is_flood_event", F.col("event_year").isNotNull().cast("int"))


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": F.year("date"), "month": F.month("date"),
                           "day_of_year": F.dayofyear("date")})


def series_order() -> Window:
    """Each district's rows in date order; a day with two river measures orders by measure."""
    return (Window.partitionBy("state", "district")
            .orderBy(F.col("date").asc(), F.col("river_measure_type").asc_nulls_first()))


def add_rolling_features(df: DataFrame) -> DataFrame:
    """Trailing row-based means and sums, and lags, skipping nulls; frames cross gaps and years."""
    w = series_order()
    cols = {}
    for n in ROLL_WINDOWS:
        frame = w.rowsBetween(1 - n, 0)
        cols[f"rainfall_roll{n}_mean"] = F.avg("rainfall_mm").over(frame)
        cols[f"rainfall_roll{n}_sum"] = F.sum("rainfall_mm").over(frame)
    for k in RAIN_LAGS:
        cols[f"rainfall_lag{k}"] = F.lag("rainfall_mm", k).over(w)
    for c in RIVER_FEATURE_COLUMNS:
        cols[f"{c}_lag1"] = F.lag(c, 1).over(w)
        cols[f"{c}_roll3_mean"] = F.avg(c).over(w.rowsBetween(-2, 0))
    return df.withColumns(cols)


def build_panel(rain_daily: DataFrame, river_daily: DataFrame, events: DataFrame,
                soil: DataFrame | None = None) -> DataFrame:
    """The 30-column labelled district-day panel.

    ``rain_daily`` is one row per state, district and day; ``river_daily`` one
    row per state, district, day and measure, so a day with both measures
    yields two panel rows.  ``soil``, when given, is left-joined on state and
    day and adds its moisture columns.
    """
    merged = rain_daily.join(river_daily, ["state", "district", "date"], "left")
    merged = merged.withColumn(
        "river_is_discharge",
        F.coalesce((F.col("river_measure_type") == DISCHARGE).cast("int"), F.lit(0)))
    extra = []
    if soil is not None:
        merged = merged.join(checked_broadcast(soil.select("state", "date", "soil_moisture_0_7cm",
                                                           "soil_moisture_7_28cm")),
                             ["state", "date"], "left")
        extra = ["soil_moisture_0_7cm", "soil_moisture_7_28cm"]
    panel = add_rolling_features(add_calendar(add_event_labels(merged, events)))
    return panel.select(*PANEL_COLUMNS, *extra)
