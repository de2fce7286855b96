"""Soil-moisture cache: newest response wins per state and day.

The cache keeps, beside each state-day value, the ``requested_at`` and
``response_id`` of the response it came from, so a merge only has to compare
those two fields: the cached row and every new row for a key meet in one
``max_by`` aggregate (no window sort), and merging the same responses again
picks the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.sources.folders import finished, subfolders

KEY = ["state", "date"]
VALUES = ["soil_moisture_0_7cm", "soil_moisture_7_28cm", "soil_source"]
PRECEDENCE = ["requested_at", "response_id"]
CACHE_COLUMNS = KEY + VALUES + PRECEDENCE


def merge_soil(rows: DataFrame, cache: DataFrame | None = None) -> DataFrame:
    """Union new rows with the cache and keep the newest response per state-day."""
    combined = rows.select(*CACHE_COLUMNS)
    if cache is not None:
        combined = cache.select(*CACHE_COLUMNS).unionByName(combined)
    winner = F.max_by(F.struct(*VALUES, *PRECEDENCE), F.struct(*PRECEDENCE))
    return (combined.groupBy(*KEY).agg(winner.alias("w"))
            .select(*KEY, *[F.col(f"w.{c}").alias(c) for c in VALUES + PRECEDENCE]))


def cache_view(cache: DataFrame) -> DataFrame:
    """The cache as users read it: one row per state-day with its values."""
    return cache.select(*KEY, *VALUES)


def _version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/version={number:06d}"


def _versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all versions that were written to their end."""
    numbers = [int(name.removeprefix("version=")) for name in subfolders(spark, root) if name.startswith("version=")]
    return sorted(n for n in numbers if finished(spark, _version_path(root, n)))


def read_soil_cache(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of the cache under ``root``, or None."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(_version_path(root, versions[-1]))


def upsert_soil_cache(spark: SparkSession, rows: DataFrame, root: str) -> tuple[str | None, bool]:
    """Merge ``rows`` into the cache under ``root`` and commit a new version if anything changed.

    Versions are written side by side (``version=NNNNNN``) and only a
    version with Spark's ``_SUCCESS`` marker is ever read, so a job that dies
    mid-write leaves the previous version in force.  Returns the path of the
    version in force and whether a new one was written.
    """
    current = read_soil_cache(spark, root)
    merged = merge_soil(rows, current)
    if current is not None:
        changed = (merged.exceptAll(current.select(*CACHE_COLUMNS)).limit(1).count() > 0
                   or current.select(*CACHE_COLUMNS).exceptAll(merged).limit(1).count() > 0)
        if not changed:
            versions = _versions(spark, root)
            return _version_path(root, versions[-1]), False
    versions = _versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    path = _version_path(root, nxt)
    # A run that stopped midway may have left a folder of this number without its marker.
    merged.write.mode("overwrite").parquet(path)
    return path, True
