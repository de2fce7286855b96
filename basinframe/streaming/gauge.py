"""Daily river statistics from gauge readings that arrive as a stream.

A reading counts only if it arrives before midnight at the start of its
acquisition day + 2 days (its day's *cutoff*); later readings are dropped as
late and counted per day.  The stream keeps no state and drops nothing: each
micro-batch writes its partial aggregates by ``(state, district, date, measure
type)`` under ``updates``, and reading adds them up.  A wrong date far ahead
thus costs no other reading, and late ones count however late they are.

A day is closed once the newest arrival time seen reaches its cutoff, since
readings arrive in order; its statistics are then appended under ``finalised``.

The query restarts where it stopped from its checkpoint.  A micro-batch that
runs again writes a new attempt beside the first, and readers take one of them.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.sources.hydro import river_readings

GROUP = ["state", "district", "date", "river_measure_type"]
LATE_AFTER_DAYS = 2
SUMS = ["river_obs_count", "value_sum", "river_daily_max", "river_daily_min", "late_count"]


def with_cutoff(readings: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Add the day's ``cutoff`` timestamp and whether each reading arrived in time."""
    cutoff = F.to_timestamp(F.date_add("date", late_after_days))
    return (readings.withColumn("cutoff", cutoff)
            .withColumn("counted", F.col("received_at").cast("timestamp") < F.col("cutoff")))


def daily_state(readings: DataFrame) -> DataFrame:
    """Per-day aggregate of counted and late readings, with the newest arrival."""
    counted = F.when(F.col("counted"), F.col("value"))
    return (with_cutoff(readings)
            .groupBy(*GROUP, "cutoff")
            .agg(F.count(counted).alias("river_obs_count"),
                 F.sum(counted).alias("value_sum"),
                 F.max(counted).alias("river_daily_max"),
                 F.min(counted).alias("river_daily_min"),
                 F.count_if(~F.col("counted")).alias("late_count"),
                 F.max(F.col("received_at").cast("timestamp")).alias("newest")))


def _finish(df: DataFrame) -> DataFrame:
    return df.filter(F.col("river_obs_count") > 0).select(
        *GROUP, (F.col("value_sum") / F.col("river_obs_count")).alias("river_daily_mean"),
        "river_daily_max", "river_daily_min", F.col("river_obs_count").cast("bigint"))


def start_gauge_stream(raw_stream: DataFrame, out_dir: str, checkpoint_root: str,
                       available_now: bool = True, processing_time: str | None = None):
    """Start the query over a streaming DataFrame of raw gauge rows."""
    readings = river_readings(raw_stream).rows

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = f"batch_id={batch_id}/attempt={time.time_ns()}"
        daily_state(batch).write.parquet(os.path.join(out_dir, "updates", attempt))
        seen = _partials(batch.sparkSession, out_dir).filter(F.col("batch_id") <= batch_id)
        span = seen.agg(F.max(F.when(F.col("batch_id") < batch_id, F.col("newest"))).alias("before"),
                        F.max("newest").alias("now"))
        closed = (seen.join(F.broadcast(span), (F.col("cutoff") <= F.col("now"))
                            & (F.col("before").isNull() | (F.col("cutoff") > F.col("before")))))
        _finish(_added_up(closed)).write.parquet(os.path.join(out_dir, "finalised", attempt))

    writer = readings.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", os.path.join(checkpoint_root, "updates"))
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _partials(spark: SparkSession, out_dir: str) -> DataFrame:
    """Partial aggregates of every micro-batch, from its last attempt."""
    updates = spark.read.parquet(os.path.join(out_dir, "updates"))
    cols = ["cutoff", *SUMS, "newest"]
    return (updates.groupBy("batch_id", *GROUP).agg(F.max_by(F.struct(*cols), F.col("attempt")).alias("n"))
            .select("batch_id", *GROUP, *[F.col(f"n.{c}").alias(c) for c in cols]))


def _added_up(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*GROUP).agg(
        F.sum("river_obs_count").alias("river_obs_count"), F.sum("value_sum").alias("value_sum"),
        F.max("river_daily_max").alias("river_daily_max"), F.min("river_daily_min").alias("river_daily_min"),
        F.sum("late_count").alias("late_count"))


def stream_daily_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Daily statistics over everything the stream has seen so far."""
    return _finish(_added_up(_partials(spark, out_dir)))


def late_readings_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    """Readings dropped as late, per acquisition day."""
    return (_partials(spark, out_dir).groupBy("date")
            .agg(F.sum("late_count").alias("late_readings"))
            .filter(F.col("late_readings") > 0))


def finalised_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Days the stream has finalised and appended."""
    days = spark.read.parquet(os.path.join(out_dir, "finalised"))
    return days.dropDuplicates(GROUP).drop("batch_id", "attempt")


def run_gauge_stream(spark: SparkSession, source_dir: str, schema, out_dir: str,
                     checkpoint_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file present under ``source_dir`` and return the daily result.

    Files are taken oldest first; ``max_files_per_trigger`` bounds each
    micro-batch so that arrival order is followed batch by batch.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    raw = reader.parquet(source_dir)
    query = start_gauge_stream(raw, out_dir, checkpoint_root)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_daily_result(spark, out_dir)
