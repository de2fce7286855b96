"""Daily and yearly hydrology aggregates over clean readings.

Every aggregate here is a hash aggregate with a map-side partial step, so a
district that holds a large share of all readings is reduced to one partial
row per task before the shuffle; no key ever brings its raw rows together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.sources.hydro import DISCHARGE, LEVEL

RAIN_KEYS = ["state", "district", "date"]
RIVER_KEYS = ["state", "district", "date", "river_measure_type"]


def rainfall_daily(rain: DataFrame) -> DataFrame:
    """Mean rainfall per state, district and day; repeated rows count each time."""
    return rain.groupBy(*RAIN_KEYS).agg(F.avg("rainfall_mm").alias("rainfall_mm"))


def river_daily(river: DataFrame) -> DataFrame:
    """Daily mean, max, min and row count per state, district, day and measure."""
    return river.groupBy(*RIVER_KEYS).agg(
        F.avg("value").alias("river_daily_mean"),
        F.max("value").alias("river_daily_max"),
        F.min("value").alias("river_daily_min"),
        F.count(F.lit(1)).alias("river_obs_count"),
    )


def regional_river_daily(river: DataFrame) -> DataFrame:
    """Per state and day, mean and max of the river readings used for state figures.

    Level readings are used, or discharge readings for a state that has no
    level readings at all.  Readings are first reduced to one partial row per
    state, day and measure; the per-state choice of measure is then a window
    over that small table (its size grows with days, not with readings).
    """
    per_type = river.groupBy("state", "date", "river_measure_type").agg(
        F.sum("value").alias("s"), F.count("value").alias("n"), F.max("value").alias("mx"))
    has_level = F.max(F.col("river_measure_type") == LEVEL).over(Window.partitionBy("state"))
    chosen = per_type.withColumn("has_level", has_level).filter(
        (F.col("river_measure_type") == LEVEL)
        | (~F.col("has_level") & (F.col("river_measure_type") == DISCHARGE)))
    return chosen.groupBy("state", "date").agg(
        (F.sum("s") / F.sum("n")).alias("river_mean"), F.max("mx").alias("river_max"))


def regional_daily(rain: DataFrame, river: DataFrame) -> DataFrame:
    """Per state and day: mean and total rain, mean and max river reading.

    ``rain`` holds rain readings and ``river`` river readings as returned by
    :mod:`basinframe.sources.hydro`.  Both sides are aggregated before they
    meet in a full outer join, so the join sees one row per state-day.
    """
    rain_day = rain.groupBy("state", "date").agg(
        F.avg("rainfall_mm").alias("rain_mean"), F.sum("rainfall_mm").alias("rain_sum"))
    river_day = regional_river_daily(river)
    return rain_day.join(river_day, ["state", "date"], "full").select(
        "state", "date", "rain_mean", "rain_sum", "river_mean", "river_max")


def _profile(df: DataFrame, value: str, prefix: str) -> DataFrame:
    return df.groupBy("state", F.year("date").alias("year")).agg(
        F.avg(value).alias(f"{prefix}_mean"),
        F.max(value).alias(f"{prefix}_max"),
        F.min(value).alias(f"{prefix}_min"),
        F.stddev_samp(value).alias(f"{prefix}_std"),
    )


def yearly_numeric_profile(rain: DataFrame, river: DataFrame,
                           river_types: tuple[str, ...] = (LEVEL,)) -> DataFrame:
    """Per state and year: mean, max, min and sample std of rain and river readings."""
    rain_year = _profile(rain, "rainfall_mm", "rain_value")
    river_year = _profile(river.filter(F.col("river_measure_type").isin(*river_types)),
                          "value", "river_value")
    cols = ["state", "year"] + [f"{p}_{s}" for p in ("rain_value", "river_value")
                                for s in ("mean", "max", "min", "std")]
    return rain_year.join(river_year, ["state", "year"], "full").select(*cols)


def series_window(*order: str) -> Window:
    """The per-district series order shared by rolling and lag features."""
    return Window.partitionBy("state", "district").orderBy(*order)
