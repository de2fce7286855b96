"""Reports over kept patches: chunk index, flood-fraction distribution,
most-flooded patches and a sampled positive rate.

Quartiles are exact.  They are read from a table of counts per distinct
value: a full tile's flood fraction is ``k / 16384``, so that table holds at
most 16,385 rows per group however many patches there are, and the rank
window runs over it rather than over the patches themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.patches import AREA
from basinframe.operators.sizing import checked_broadcast

QUARTILES = (0.25, 0.5, 0.75)
MAX_SAMPLES_PER_CHUNK = 50
TOP_PATCHES = 16


def patch_index(tiles: DataFrame) -> DataFrame:
    """Per area and chunk: kept patches, with the area's candidate tiles and kept totals.

    ``tiles`` holds every full tile with ``kept``, ``is_empty_kept`` and
    ``chunk_id`` (null for tiles not kept).
    """
    area = tiles.groupBy(*AREA).agg(
        F.count(F.lit(1)).alias("candidates"), F.count_if("kept").alias("kept_patches"),
        F.count_if(F.col("kept") & F.col("is_empty_kept")).alias("empty_kept_patches"))
    chunks = (tiles.filter("kept").groupBy(*AREA, "chunk_id")
              .agg(F.count(F.lit(1)).alias("patches"), F.avg("flood_fraction").alias("mean_flood_fraction")))
    return chunks.join(area, AREA)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs=QUARTILES) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``keys``, as ``q<percent>`` columns.

    Position ``h = p * (n - 1)`` over the sorted values; the result is
    ``v[floor h] + (h - floor h) * (v[ceil h] - v[floor h])``.  Ranks come
    from cumulative counts of distinct values, so the window's size is the
    number of distinct values per group.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("c"))
    upto = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("hi", F.sum("c").over(upto)).withColumn("lo", F.col("hi") - F.col("c"))
    n = counts.groupBy(*keys).agg(F.sum("c").alias("n"))
    wanted = n.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(i).alias("p"), (F.lit(p) * (F.col("n") - 1)).alias("h")) for i, p in enumerate(probs)
    ])).alias("q")).select(*keys, "q.p", "q.h")
    ends = wanted.select(*keys, "p", "h", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("h").alias("idx")),
        F.struct(F.lit(1).alias("side"), F.ceil("h").alias("idx")))).alias("e")).select(
        *keys, "p", "h", "e.side", "e.idx")
    hit = ends.join(ranked, keys).filter((F.col("idx") >= F.col("lo")) & (F.col("idx") < F.col("hi")))
    both = hit.groupBy(*keys, "p", "h").agg(
        F.max(F.when(F.col("side") == 0, F.col(value))).alias("v0"),
        F.max(F.when(F.col("side") == 1, F.col(value))).alias("v1"))
    q = F.col("v0") + (F.col("h") - F.floor("h")) * (F.col("v1") - F.col("v0"))
    cols = [F.max(F.when(F.col("p") == i, q)).alias(f"q{int(round(p * 100))}") for i, p in enumerate(probs)]
    return both.groupBy(*keys).agg(*cols)


def fraction_describe(kept: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of kept patches' flood fraction per year."""
    keys = keys or ["state", "year"]
    basic = kept.groupBy(*keys).agg(
        F.count("flood_fraction").alias("count"), F.avg("flood_fraction").alias("mean"),
        F.stddev_samp("flood_fraction").alias("std"), F.min("flood_fraction").alias("min"),
        F.max("flood_fraction").alias("max"))
    q = exact_quantiles(kept, keys, "flood_fraction")
    return basic.join(q, keys, "left").select(*keys, "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def most_flooded(kept: DataFrame, k: int = TOP_PATCHES) -> DataFrame:
    """The ``k`` patches with the most flooded pixels; ties go to the earlier patch in area and row-major order."""
    flooded = F.round(F.col("flood_fraction") * F.col("pixels")).cast("long")
    return (kept.select(*AREA, "row", "col", "pixels", "flood_fraction", flooded.alias("flooded_pixels"))
            .orderBy(F.desc("flooded_pixels"), *AREA, "row", "col").limit(k))


def sampled_positive_rate(chunked: DataFrame, max_samples: int = MAX_SAMPLES_PER_CHUNK) -> DataFrame:
    """Flood share from up to ``max_samples`` evenly spaced patches of every chunk.

    In a chunk of ``n`` patches the sampled positions are ``floor(i * (n - 1)
    / (m - 1))`` for ``i < m = min(n, max_samples)``, the last one exactly
    ``n - 1``.  Per state and year the rate is the mean flood fraction of the
    sampled patches; ``state_rate`` is the mean of a state's yearly rates.
    """
    sizes = chunked.groupBy(*AREA, "chunk_id").agg(F.count(F.lit(1)).alias("n"))
    m = F.least(F.col("n"), F.lit(max_samples))
    step = (F.col("n") - 1).cast("double") / F.greatest(m - 1, F.lit(1)).cast("double")
    i = F.col("i")
    pos = F.when(i == m - 1, F.col("n") - 1).otherwise(F.floor(i.cast("double") * step))
    picks = (sizes.select(*AREA, "chunk_id", "n", F.explode(F.sequence(F.lit(0), m - 1)).alias("i"))
             .select(*AREA, "chunk_id", pos.cast("int").alias("local_patch")).distinct())
    sampled = chunked.join(checked_broadcast(picks), AREA + ["chunk_id", "local_patch"], "left_semi")
    yearly = sampled.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("sampled_patches"), F.avg("flood_fraction").alias("positive_rate"))
    state = yearly.groupBy("state").agg(F.avg("positive_rate").alias("state_rate"))
    return yearly.join(state, "state")
