"""Evaluation of labels against predictions or scores, optionally per group.

ROC AUC and average precision need every score's rank.  Rather than one
global sort, scores are cut into ordered buckets; per-bucket totals (a small
table) give each bucket's offset, and the ranking runs within each bucket
only.  Ties are handled exactly by aggregating equal scores first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.sizing import checked_broadcast

SCORE_BUCKETS = 4096


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "prediction",
                     by: list[str] | None = None) -> DataFrame:
    """Counts per actual and predicted class."""
    by = by or []
    return df.groupBy(*by, F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def binary_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                  by: list[str] | None = None) -> DataFrame:
    by = by or []
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 1) & (p == 1)).alias("tp"))


def _div(a, b):
    return F.coalesce(F.try_divide(a, b), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          by: list[str] | None = None) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    A ratio with a zero denominator is 0.  Long form:
    ``(by..., class, precision, recall, f1_score, support)``; the accuracy row
    carries accuracy in all three score columns.
    """
    by = by or []
    c = binary_counts(df, label, prediction, by)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1 = _div(2 * p1 * r1, p1 + r1)
    f0 = _div(2 * p0 * r0, p0 + r0)
    s0, s1 = tn + fp, tp + fn
    n = s0 + s1
    acc = _div(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("class"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1_score"), s.alias("support"))
    rows = F.array(
        row("0", p0, r0, f0, s0), row("1", p1, r1, f1, s1), row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted avg", _div(p0 * s0 + p1 * s1, n), _div(r0 * s0 + r1 * s1, n),
            _div(f0 * s0 + f1 * s1, n), n))
    return c.select(*by, F.inline(rows))


def _score_steps(df: DataFrame, label: str, score: str, by: list[str], buckets: int) -> DataFrame:
    """Per distinct score (per group): positives, negatives, and positives and negatives above it."""
    s = F.col(score).cast("double")
    per_score = df.filter(s.isNotNull()).groupBy(*by, s.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    if by:
        bounds = per_score.groupBy(*by).agg(F.min("s").alias("lo"), F.max("s").alias("hi"))
        ranged = per_score.join(checked_broadcast(bounds), by)
    else:
        ranged = per_score.withColumns({"lo": per_score.select(F.min("s")).scalar(),
                                        "hi": per_score.select(F.max("s")).scalar()})
    lo, hi = F.col("lo"), F.col("hi")
    width = F.when(hi > lo, (hi - lo) / F.lit(buckets)).otherwise(F.lit(1.0))
    bucket = F.least(F.floor((hi - F.col("s")) / width), F.lit(buckets - 1)).cast("int")
    stepped = ranged.withColumn("bucket", bucket).drop("lo", "hi")
    totals = stepped.groupBy(*by, "bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    before = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "bucket", F.coalesce(F.sum("bpos").over(before), F.lit(0)).alias("opos"),
                            F.coalesce(F.sum("bneg").over(before), F.lit(0)).alias("oneg"))
    within = Window.partitionBy(*by, "bucket").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    return (stepped.join(offsets, [*by, "bucket"])
            .withColumn("pos_above", F.col("opos") + F.coalesce(F.sum("pos").over(within), F.lit(0)))
            .withColumn("neg_above", F.col("oneg") + F.coalesce(F.sum("neg").over(within), F.lit(0))))


def roc_curve(df: DataFrame, label: str = "label", score: str = "score",
              by: list[str] | None = None, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """False and true positive rates at each distinct score used as threshold (score >= s)."""
    by = by or []
    steps = _score_steps(df, label, score, by, buckets)
    if by:
        totals = steps.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
        steps = steps.join(checked_broadcast(totals), by)
    else:
        steps = steps.withColumns({"P": steps.select(F.sum("pos")).scalar(),
                                   "N": steps.select(F.sum("neg")).scalar()})
    return steps.select(*by, F.col("s").alias("threshold"),
                        _div(F.col("neg_above") + F.col("neg"), F.col("N")).alias("fpr"),
                        _div(F.col("pos_above") + F.col("pos"), F.col("P")).alias("tpr"))


def ranking_metrics(df: DataFrame, label: str = "label", score: str = "score",
                    by: list[str] | None = None, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """ROC AUC (trapezoids, ties split) and average precision per group; null AUC with one class."""
    by = by or []
    steps = _score_steps(df, label, score, by, buckets)
    tp_at = F.col("pos_above") + F.col("pos")
    fp_at = F.col("neg_above") + F.col("neg")
    agg = steps.groupBy(*by).agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("neg") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("auc_num"),
        F.sum(F.col("pos") * tp_at / (tp_at + fp_at)).alias("ap_num"))
    return agg.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc_num") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("ap_num") / F.col("P")).alias("average_precision"))


def regression_metrics(df: DataFrame, label: str = "label", prediction: str = "prediction",
                       by: list[str] | None = None, threshold: float = 0.10) -> DataFrame:
    """MAE, RMSE and Pearson r per group, and binary figures with both sides cut at ``threshold``.

    ``pearson_r`` is null when the target or the prediction is constant.
    Binary figures treat ``value >= threshold`` as positive; a ratio with a
    zero denominator is 0.
    """
    by = by or []
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    yb, pb = y >= F.lit(threshold), p >= F.lit(threshold)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.covar_pop(y, p).alias("cov"), F.stddev_pop(y).alias("sy"), F.stddev_pop(p).alias("sp"),
        F.count_if(yb & pb).alias("tp"), F.count_if(~yb & pb).alias("fp"),
        F.count_if(yb & ~pb).alias("fn"), F.count_if(yb == pb).alias("agree"))
    precision = _div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _div(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *by, "rows", "mae", "rmse",
        F.when((F.col("sy") > 0) & (F.col("sp") > 0),
               F.try_divide(F.col("cov"), F.col("sy") * F.col("sp"))).alias("pearson_r"),
        (F.col("agree") / F.col("rows")).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), _div(2 * precision * recall, precision + recall).alias("f1"))
