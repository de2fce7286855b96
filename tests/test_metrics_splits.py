"""Metrics and splits on small hand-worked inputs and against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from basinframe.operators import metrics, splits


def test_auc_and_average_precision_hand_worked(spark):
    df = spark.createDataFrame([(0, 1.0), (1, 2.0), (0, 3.0), (1, 10.0)], "label int, score double")
    r = metrics.ranking_metrics(df).collect()[0]
    assert abs(r.roc_auc - 0.75) < 1e-12
    assert abs(r.average_precision - 0.8333333333333334) < 1e-12


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(rows):
    total_pos = sum(y for y, _ in rows)
    ap = 0.0
    for t in sorted({s for _, s in rows}, reverse=True):
        sel = [(y, s) for y, s in rows if s >= t]
        tp = sum(y for y, _ in sel)
        at = sum(y for y, s in rows if s == t)
        ap += at / total_pos * tp / len(sel)
    return ap


def test_ranking_metrics_match_brute_force_with_ties_and_groups(spark):
    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), round(rng.random(), 2)) for g in ("a", "b") for _ in range(300)]
    rows.append(("b", 1, None))
    df = spark.createDataFrame(rows, "g string, label int, score double")
    got = {r.g: r for r in metrics.ranking_metrics(df, by=["g"], buckets=16).collect()}
    for g in ("a", "b"):
        sub = [(y, s) for gg, y, s in rows if gg == g and s is not None]
        assert abs(got[g].roc_auc - _brute_auc(sub)) < 1e-9
        assert abs(got[g].average_precision - _brute_ap(sub)) < 1e-9


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert metrics.ranking_metrics(df).collect()[0].roc_auc is None


def test_classification_report_from_published_confusion_counts(spark):
    rows = ([(0, 0)] * 31650 + [(0, 1)] * 3038 + [(1, 0)] * 221 + [(1, 1)] * 5091)
    df = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert abs(rep["1"].precision - 0.626276) < 1e-6
    assert abs(rep["1"].recall - 0.958396) < 1e-6
    assert abs(rep["1"].f1_score - 0.757533) < 1e-6
    assert abs(rep["accuracy"].precision - 0.918525) < 1e-6


def test_quotas_match_published_supports():
    assert splits.class_quotas({0: 44882, 1: 6873}, 40000) == {0: 34688, 1: 5312}
    assert sum(splits.class_quotas({0: 5, 1: 1, 2: 1}, 3).values()) == 3


def test_stratified_limit_is_exact_and_seeded(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, label int")
    a = splits.stratified_limit(df, "label", 1000, keys=["id"], bucket_bits=4)
    b = splits.stratified_limit(df, "label", 1000, keys=["id"], bucket_bits=8)
    counts = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    assert counts == splits.class_quotas({0: 4285, 1: 715}, 1000)
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert splits.stratified_limit(df, "label", 10_000, keys=["id"]).count() == 5000


def test_group_split_keeps_groups_whole(spark):
    rows = [(g, i) for g in range(10) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, i int")
    out = splits.group_split(df, ["g"], 0.2)
    per = out.groupBy("g").agg({"split": "count"}).count()
    assert per == 10
    sides = {(r.g, r.split) for r in out.select("g", "split").distinct().collect()}
    assert len(sides) == 10
    assert sum(1 for _, s in sides if s == "test") == 2


def test_random_split_holds_out_exactly_the_ceiling_and_is_seeded(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    a = splits.random_split(df, ["k"], 0.2, seed=5)
    b = splits.random_split(df, ["k"], 0.2, seed=5)
    c = splits.random_split(df, ["k"], 0.2, seed=6)
    test_a = {r.k for r in a.filter("split = 'test'").collect()}
    assert len(test_a) == 201 and a.count() == 1003
    assert test_a == {r.k for r in b.filter("split = 'test'").collect()}
    assert test_a != {r.k for r in c.filter("split = 'test'").collect()}


def test_group_split_holds_out_whole_groups_with_a_hot_group(spark):
    # One made-up group holds a third of all rows.
    rows = [(i, "hot" if i % 3 == 0 else f"g{i % 40}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id int, g string")
    out = splits.group_split(df, ["g"], 0.25)
    per_group = out.groupBy("g").agg(F.countDistinct("split").alias("k")).collect()
    assert all(r.k == 1 for r in per_group)
    n_groups = df.select("g").distinct().count()
    assert out.filter("split = 'test'").select("g").distinct().count() == -(-n_groups // 4)
    assert out.count() == 3000


def test_year_holdout_falls_back_to_last_year(spark):
    df = spark.createDataFrame([(2019, 0), (2019, 1), (2020, 0), (2021, 1), (2021, 0)], "year int, y int")
    got = {r.year: r.split for r in splits.year_holdout(df, "y", [2020]).collect()}
    assert got == {2019: "train", 2020: "val", 2021: "train"}
    strict = {r.year: r.split for r in splits.year_holdout(df, "y", [2020], require_both_classes=True).collect()}
    assert strict == {2019: "train", 2020: "train", 2021: "val"}
    missing = {r.year: r.split for r in splits.year_holdout(df, "y", [2030]).collect()}
    assert missing == {2019: "train", 2020: "train", 2021: "val"}


def test_region_holdout_drops_unlisted_states(spark):
    df = spark.createDataFrame([("Kerala",), ("Assam",), ("Odisha",)], "state string")
    got = {r.state: r.split for r in splits.region_holdout(df, ["Kerala"], ["Assam"]).collect()}
    assert got == {"Kerala": "train", "Assam": "val"}


def test_regression_metrics_match_numpy_and_null_r_for_constant_target(spark):
    import numpy as np
    rnd = random.Random(11)
    rows = [("a", rnd.random(), rnd.random()) for _ in range(50)] + [("c", 0.3, rnd.random()) for _ in range(5)]
    df = spark.createDataFrame(rows, "g string, label double, prediction double")
    got = {r.g: r for r in metrics.regression_metrics(df, by=["g"]).collect()}
    y = np.array([r[1] for r in rows if r[0] == "a"])
    p = np.array([r[2] for r in rows if r[0] == "a"])
    a = got["a"]
    assert np.isclose(a.mae, np.abs(y - p).mean()) and np.isclose(a.rmse, np.sqrt(((y - p) ** 2).mean()))
    assert np.isclose(a.pearson_r, np.corrcoef(y, p)[0, 1])
    yb, pb = y >= 0.1, p >= 0.1
    tp, fp, fn = (yb & pb).sum(), (~yb & pb).sum(), (yb & ~pb).sum()
    assert np.isclose(a.accuracy, (yb == pb).mean())
    assert np.isclose(a.precision, tp / (tp + fp)) and np.isclose(a.recall, tp / (tp + fn))
    assert got["c"].pearson_r is None and got["c"].rows == 5


@pytest.mark.parametrize("rows, test_from", [
    ([(2017, 0), (2018, 1), (2024, 0), (2024, 1), (2026, 0)], 2024), ([(2019, 0), (2020, 0)], 2020)])
def test_temporal_split_keeps_all_years(spark, rows, test_from):
    """The last year with both classes starts the test rows; without one it is the last year."""
    tagged = splits.temporal_split(spark.createDataFrame(rows, "year int, y int"), "y").collect()
    assert sorted((r.year, r.y, r.split) for r in tagged) == sorted((year, y, "test" if year >= test_from else "train") for year, y in rows)
