"""Stored soil-moisture service responses to state-day rows.

Each response holds a JSON payload whose ``daily`` object carries parallel
arrays: ``time`` (ISO dates) and the mean soil moisture of two depths.  The
payload is parsed with a declared schema on the executors (``from_json``), and
``posexplode`` turns position ``i`` of the arrays into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.sources.hydro import Readings

SOIL_SOURCE = "open_meteo_archive"

PAYLOAD_SCHEMA = ("struct<daily: struct<time: array<string>, "
                  "soil_moisture_0_to_7cm_mean: array<double>, "
                  "soil_moisture_7_to_28cm_mean: array<double>>>")


def soil_rows(responses: DataFrame, source: str = SOIL_SOURCE) -> Readings:
    """One row per response and payload position, plus the responses without daily times.

    Row columns: ``response_id, requested_at, state, date,
    soil_moisture_0_7cm, soil_moisture_7_28cm, soil_source``; a missing array
    or element gives null.  Copies of a response are collapsed first.
    """
    parsed = (responses.dropDuplicates(["response_id"])
              .withColumn("daily", F.from_json("payload", PAYLOAD_SCHEMA).getField("daily")))
    times = F.col("daily.time")
    skipped = parsed.filter(times.isNull()).select("response_id", "state", "requested_at")
    exploded = parsed.filter(times.isNotNull()).select(
        "response_id", "requested_at", "state", "daily",
        F.posexplode(times).alias("i", "time"))
    rows = exploded.select(
        "response_id", "requested_at", "state",
        F.try_to_date("time", "yyyy-MM-dd").alias("date"),
        F.get(F.col("daily.soil_moisture_0_to_7cm_mean"), F.col("i")).alias("soil_moisture_0_7cm"),
        F.get(F.col("daily.soil_moisture_7_to_28cm_mean"), F.col("i")).alias("soil_moisture_7_28cm"),
        F.lit(source).alias("soil_source"),
    ).filter(F.col("date").isNotNull())
    return Readings(rows, skipped)
