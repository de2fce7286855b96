"""Loading the stored input tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# State, first and last day of every water event.
EVENTS = "flood_events"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(root, name))


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, EVENTS)
