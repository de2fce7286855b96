"""Summaries of the district-day panel: per state and year, event contrast,
missing values, daily timelines, correlations and label balance.

Each summary is a single aggregate (partial then final) over the panel; the
correlation matrix is one aggregate holding every pair's sums.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CORRELATION_COLUMNS = ("is_flood_event", "rainfall_mm", "rainfall_roll3_sum", "rainfall_roll7_sum",
                       "river_daily_mean", "river_daily_max")


def state_year_summary(panel: DataFrame) -> DataFrame:
    """Rows, flood rows, distinct districts, mean and max rain, mean river level per state-year."""
    return (panel.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_flood_event").cast("bigint").alias("flood_event_rows"),
        F.count_distinct("district").alias("districts"),
        F.avg("rainfall_mm").alias("avg_rainfall_mm"),
        F.max("rainfall_mm").alias("max_rainfall_mm"),
        F.avg("river_daily_mean").alias("avg_river_daily_mean"))
        .orderBy("state", "year"))


def missing_profile(df: DataFrame) -> DataFrame:
    """Share of null values of every column, largest first (NaN counts as missing)."""
    def missing(c: str):
        col = F.col(f"`{c}`")
        kind = dict(df.dtypes)[c]
        isna = col.isNull() | F.isnan(col) if kind in ("double", "float") else col.isNull()
        return F.avg(isna.cast("double")).alias(c)
    wide = df.agg(*[missing(c) for c in df.columns])
    stacked = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("missing_fraction"))
        for c in df.columns])))
    return stacked.orderBy(F.desc("missing_fraction"), "column")


def event_contrast(panel: DataFrame) -> DataFrame:
    """Per state and label: rows, mean rain, interpolated 95th percentile of rain, mean river level."""
    return panel.groupBy("state", "is_flood_event").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("rainfall_mm").alias("rainfall_mean"),
        F.percentile("rainfall_mm", 0.95).alias("rainfall_p95"),
        F.avg("river_daily_mean").alias("river_mean"))


def event_rain_pivot(panel: DataFrame) -> DataFrame:
    """Mean rain per state with event and non-event days side by side."""
    return (panel.groupBy("state").pivot("is_flood_event", [0, 1]).agg(F.avg("rainfall_mm"))
            .withColumnRenamed("0", "non_event_rainfall_mm").withColumnRenamed("1", "event_rainfall_mm"))


def daily_timeline(panel: DataFrame) -> DataFrame:
    """Per state and day: mean rain over districts and whether the day is in an event."""
    return panel.groupBy("state", "date").agg(
        F.avg("rainfall_mm").alias("rainfall_mm"), F.max("is_flood_event").alias("is_flood_event"))


def _pearson(a: str, b: str):
    """Pearson correlation over rows where both values exist; null when either is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(panel: DataFrame, columns: tuple[str, ...] = CORRELATION_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlations as ``(column_a, column_b, correlation)``."""
    pairs = [(a, a) for a in columns] + list(combinations(columns, 2))
    wide = panel.agg(*[_pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    cells = []
    for a, b in pairs:
        v = F.col(f"{a}__{b}")
        cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), v.alias("correlation")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"), v.alias("correlation")))
    return wide.select(F.inline(F.array(*cells)))


def class_balance(df: DataFrame, label: str = "is_flood_event") -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("fraction", F.col("rows") / total)


def split_summary(df: DataFrame, keys: list[str], label: str = "is_flood_event") -> DataFrame:
    """Rows, flood rows and flood rate per split, state, year or any other keys."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(label).cast("bigint").alias("flood_rows"),
        F.avg(F.col(label).cast("double")).alias("flood_rate"))
