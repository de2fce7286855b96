"""Folders on any file system that Spark can reach: results, saved models and what is already finished."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basinframe.session import ensure_checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder below the one that the whole cluster shares."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _located(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def finished(spark: SparkSession, path: str) -> bool:
    """Whether Spark has written a table or model to ``path`` to its end."""
    files, where = _located(spark, f"{path}/_SUCCESS")
    return files.exists(where)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``; none if it does not exist."""
    files, where = _located(spark, path)
    if not files.exists(where):
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(where) if f.isDirectory())


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """A fresh shared folder for tables that only one run needs; it is deleted afterwards."""
    path = new_folder(spark, purpose)
    try:
        yield path
    finally:
        files, where = _located(spark, path)
        files.delete(where, True)


# Rows that a reader unpacks at once where each holds long arrays.
WIDE_ROWS = {"parquet.block.row.count.limit": "16"}


def stored(df: DataFrame, path: str, wide: bool = False) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so that later steps scan only the columns they use.

    ``wide`` rows, which hold long arrays, are written so that few of them are in memory at once.
    """
    df.write.option("compression", "zstd").options(**WIDE_ROWS if wide else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def skipped_damage(spark: SparkSession) -> Iterator[None]:
    """Take damaged files for empty ones, to find out what they lack."""
    setting = "spark.sql.files.ignoreCorruptFiles"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_parts(df: DataFrame, path: str, *keys: str, rows_per_file: int = 0, wide: bool = False) -> None:
    """Write ``df`` by ``keys``, replacing only the parts that it has rows for; 0 sets no limit to a file's rows.

    ``wide`` is that of :func:`stored`.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file)
     .options(**WIDE_ROWS if wide else {}).partitionBy(*keys).parquet(path))


def read_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table back with the columns and types of ``schema``; empty if nothing was written."""
    if not subfolders(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
