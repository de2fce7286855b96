"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder for intermediate files under the cluster's shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    A stored table survives lost executors, is computed once however often it
    is used, and has a known size, so Spark itself decides which joins with it
    may broadcast.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """64-bit key of a text, 0 for null; with the row's id it tells rows with a repeated id apart."""
    return F.when(text.isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(text))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; letters outside ASCII keep their case.

    ``lower`` does that already, and fast, where every character is one byte.
    """
    upper, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return (F.when(F.length(text) == F.octet_length(text), F.lower(text))
            .otherwise(F.translate(text, upper, small)))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and hand it to ``use``, however often that refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
