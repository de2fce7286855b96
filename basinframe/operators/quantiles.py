"""Exact quantiles per group without a buffer that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.sizing import checked_broadcast

BUCKETS = 4096


def exact_quantile(df: DataFrame, by: list[str], value: str, share: float, name: str) -> DataFrame:
    """``by`` and ``name``: the quantile of ``value``, interpolated between neighbouring values; nulls are left out.

    Counts per bucket of the value range tell which buckets hold the two wanted
    ranks; only their values are counted one by one.
    """
    values = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    bounds = values.groupBy(*by).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("n").alias("total"))
    # Rank from 0 that the quantile lies at, between two whole ones.
    ranged = values.join(checked_broadcast(bounds.withColumn("rank", (F.col("total") - 1) * F.lit(share))), by)
    width = (F.col("high") - F.col("low")) / BUCKETS
    bucketed = ranged.withColumn("bucket", F.when(width > 0, F.floor((F.col("v") - F.col("low")) / width)).otherwise(0))
    totals = bucketed.groupBy(*by, "bucket").agg(F.sum("n").alias("held"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
    near = (bucketed.join(checked_broadcast(totals), [*by, "bucket"])
            .where((F.col("before") <= F.ceil("rank")) & (F.col("before") + F.col("held") > F.floor("rank"))))
    within = Window.partitionBy(*by, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    counted = near.withColumn("until", F.col("before") + F.sum("n").over(within))

    def at(rank):
        return F.min(F.when(F.col("until") > rank, F.col("v")))

    found = counted.groupBy(*by).agg(at(F.floor("rank")).alias("a"), at(F.ceil("rank")).alias("b"), F.max(F.col("rank") - F.floor("rank")).alias("part"))
    return found.select(*by, (F.col("a") + (F.col("b") - F.col("a")) * F.col("part")).alias(name))
