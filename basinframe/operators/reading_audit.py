"""Account of raw rain and river rows: which are used by the daily tables, and why others are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.functions import text
from basinframe.operators.sizing import checked_broadcast
from basinframe.sources.folders import subfolders
from basinframe.sources.hydro import measure_type, rain_layouts

RIVER_FILES = "_Riverlevel.csv"


def _outcome(usable: Column, date: Column, value: Column) -> Column:
    """The first thing wrong with a row, in the order in which rows are cleaned."""
    return (F.when(~F.coalesce(usable, F.lit(False)), "file").when(text.normalize_state("state").isNull(), "state")
            .when(F.col("district").isNull(), "district").when(date.isNull(), "date").when(value.isNull(), "value").otherwise("used"))


def judged_readings(rain: DataFrame, gauge: DataFrame) -> DataFrame:
    """Every raw row with its ``source``, ``header`` and ``outcome``; dates and values as written."""
    layouts = checked_broadcast(rain_layouts(rain).select("header", "standard"))
    rain = rain.join(layouts, "header", "left").select(
        F.lit("rain").alias("source"), "source_file", "header", "state", "district", F.lit(None).cast("string").alias("station"),
        F.col("obs_date").alias("observed"), F.col("rainfall").alias("value"),
        _outcome(F.col("standard"), text.iso_date("obs_date"), text.plain_decimal("rainfall")).alias("outcome"))
    usable = F.col("source_file").endswith(RIVER_FILES) & measure_type("measure_header").isNotNull()
    river = gauge.select(
        F.lit("river").alias("source"), "source_file", F.col("measure_header").alias("header"), "state", "district", "station",
        F.col("acquired_at").alias("observed"), F.col("reading").alias("value"),
        _outcome(usable, text.gauge_time("acquired_at"), text.plain_decimal("reading")).alias("outcome"))
    return rain.union(river)


def reading_audit(judged: DataFrame) -> DataFrame:
    """Rows per source, file, header and outcome."""
    return judged.groupBy("source", "source_file", "header", "outcome").agg(F.count(F.lit(1)).alias("row_count"))


def _fingerprint(rows: DataFrame) -> tuple:
    """Count and order-free checksums of all rows, repeated ones included."""
    key = F.xxhash64(*rows.columns)
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(key % 1_000_003), F.sum(F.shiftright(key, 32))).first())


def write_if_changed(rows: DataFrame, path: str) -> bool:
    """Replace the table at ``path`` unless it holds just these rows; tells whether it was written."""
    spark = rows.sparkSession
    if subfolders(spark, path) and _fingerprint(spark.read.parquet(path).select(*rows.columns)) == _fingerprint(rows):
        return False
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy("source").parquet(path)
    return True
