"""Train and test splits and exact stratified row caps.

Rows are drawn by a seeded 64-bit hash of their key columns.  A per-class
draw of exactly ``n`` rows needs the ``n`` smallest hashes of that class;
instead of sorting a whole class in one task, hashes are cut into ``buckets``
ordered ranges, the small table of per-bucket counts finds the one bucket per
class where the quota runs out, and only that bucket's rows are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.sizing import attach

DEFAULT_SEED = 42
HASH_BUCKET_BITS = 12


def seeded_hash(keys: list[str], seed: int = DEFAULT_SEED):
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def class_quotas(counts: dict, max_rows: int) -> dict:
    """Largest-remainder shares of ``max_rows``; a class too rare for a whole row gets one."""
    total = sum(counts.values())
    common = {c: n for c, n in counts.items() if n * max_rows >= total}
    if len(common) < len(counts):
        rare = dict.fromkeys(counts.keys() - common.keys(), 1)
        return rare | class_quotas(common, max_rows - len(rare))
    shares = {c: divmod(n * max_rows, total) for c, n in counts.items()}
    spare = max_rows - sum(whole for whole, _ in shares.values())
    rounded_up = sorted(shares, key=lambda c: (-shares[c][1], str(c)))[:max(spare, 0)]
    return {c: whole + (c in rounded_up) for c, (whole, _) in shares.items()}


def stratified_limit(df: DataFrame, target: str, max_rows: int, keys: list[str],
                     seed: int = DEFAULT_SEED, bucket_bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """At most ``max_rows`` rows with class shares kept; exact counts, seeded choice.

    Below the cap the input is returned unchanged.  ``keys`` must identify a
    row; the class counts are one tiny aggregate collected to the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(target).count().collect()}
    if sum(counts.values()) <= max_rows:
        return df
    quota = class_quotas(counts, max_rows)
    quota_df = df.sparkSession.createDataFrame([(k, int(v)) for k, v in quota.items()],
                                               f"{target} {dict(df.dtypes)[target]}, quota long")
    h = seeded_hash(keys, seed)
    tagged = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bucket_bits))
    per_bucket = tagged.groupBy(target, "_b").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(target).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    cum = (per_bucket.withColumn("_cum", F.sum("_n").over(upto))
           .join(F.broadcast(quota_df), target)
           .withColumn("_before", F.col("_cum") - F.col("_n")))
    # Buckets wholly inside the quota, and the one bucket where it runs out.
    plan = cum.filter(F.col("_before") < F.col("quota")).select(
        target, "_b", F.when(F.col("_cum") <= F.col("quota"), F.lit(None))
        .otherwise(F.col("quota") - F.col("_before")).alias("_take"))
    chosen = tagged.join(F.broadcast(plan), [target, "_b"])
    full = chosen.filter(F.col("_take").isNull())
    edge = chosen.filter(F.col("_take").isNotNull())
    rank = F.row_number().over(Window.partitionBy(target, "_b").orderBy("_h", *keys))
    edge = edge.withColumn("_r", rank).filter(F.col("_r") <= F.col("_take")).drop("_r")
    return full.unionByName(edge).drop("_h", "_b", "_take")


def temporal_split(df: DataFrame, target: str, test_year: int | None = None) -> DataFrame:
    """Tag every row ``train`` or ``test``: rows from ``test_year`` on are for testing.

    Without a given year it is the last one that holds both classes, or the
    last one at all.
    """
    if test_year is None:
        years = df.groupBy("year").agg((F.count_distinct(target) > 1).alias("both"))
        test_year = years.agg(F.coalesce(F.max(F.when(F.col("both"), F.col("year"))), F.max("year"))).first()[0]
    return df.withColumn("split", F.when(F.col("year") >= F.lit(test_year), "test").otherwise("train"))


def group_split(df: DataFrame, groups: list[str], test_fraction: float = 0.2,
                seed: int = DEFAULT_SEED) -> DataFrame:
    """Hold out a seeded ``ceil(test_fraction * groups)`` of whole groups as ``test``.

    The test groups are those with the smallest seeded hashes, drawn with
    :func:`stratified_limit` over the distinct groups as a single class, so
    no task ever ranks all groups.
    """
    distinct = df.select(*groups).distinct()
    n_groups = distinct.count()
    n_test = -(-int(round(test_fraction * n_groups * 1e9)) // int(1e9)) if n_groups else 0
    if n_test == 0:
        return df.withColumn("split", F.lit("train"))
    picked = stratified_limit(distinct.withColumn("_one", F.lit(0)), "_one", n_test, groups, seed)
    tags = picked.select(*groups, F.lit("test").alias("split"))
    out = attach(df, tags, groups, "left")
    return out.withColumn("split", F.coalesce(F.col("split"), F.lit("train")))


def random_split(df: DataFrame, keys: list[str], test_fraction: float = 0.2,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded row split: ``ceil(test_fraction * rows)`` rows tagged ``test``; ``keys`` identify a row."""
    return group_split(df, keys, test_fraction, seed)


def year_holdout(df: DataFrame, target: str, val_years: list[int],
                 require_both_classes: bool = False) -> DataFrame:
    """``val`` for the listed years, ``train`` for the others.

    When the listed years hold no rows (or, with ``require_both_classes``,
    either side lacks a class) the last year present is held out instead.
    """
    def classes(split_col):
        row = (df.withColumn("_s", split_col)
               .groupBy("_s").agg(F.count_distinct(target).alias("k")).collect())
        return {r["_s"]: r["k"] for r in row}

    split = F.when(F.col("year").isin(*val_years), "val").otherwise("train")
    k = classes(split)
    bad = "val" not in k or (require_both_classes and (k.get("val", 0) < 2 or k.get("train", 0) < 2))
    if bad:
        last = df.agg(F.max("year")).first()[0]
        split = F.when(F.col("year") == F.lit(last), "val").otherwise("train")
    return df.withColumn("split", split)


def region_holdout(df: DataFrame, train_states: list[str], val_states: list[str]) -> DataFrame:
    """Train on some states and validate on others; rows of unlisted states are left out."""
    split = (F.when(F.col("state").isin(*val_states), "val")
              .when(F.col("state").isin(*train_states), "train"))
    return df.withColumn("split", split).filter(F.col("split").isNotNull())
