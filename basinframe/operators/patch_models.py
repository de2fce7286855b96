"""Models on stored patch tables: water per patch from its own and its neighbours' figures, and pooled experiments."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.operators import metrics
from basinframe.operators.saved_models import assembled, balanced_weight, exact, fitted, importance, steady_rows
from basinframe.operators.sizing import materialize
from basinframe.operators.stored_patches import FEATURES, finite, neighbour_sums, patch_places

HYDROLOGY = ["rain_event_mm", "river_event_max"]
NODE_INPUTS = [*FEATURES, *[f"around_{c}" for c in FEATURES], "neighbours", *HYDROLOGY]
WATER_FRACTION = 0.01
EVENT_FRACTION = 0.02
SEED = 11


def node_inputs(patches: DataFrame) -> DataFrame:
    """Every patch with its figures, the mean figures of its neighbours, and its year's rain and river."""
    clean = patches.withColumns({c: finite(c) for c in [*FEATURES, *HYDROLOGY]})
    fraction = F.when(~F.isnan("label_fraction"), F.col("label_fraction").cast("double"))
    return materialize(neighbour_sums(patch_places(clean), FEATURES).select(
        "patch_id", "state", "year", fraction.alias("fraction"), *[F.col(c).cast("double") for c in NODE_INPUTS]))


def _split(holdout: int) -> Column:
    return F.when(F.col("year") == holdout, "validation").otherwise("train").alias("split")


def classify_nodes(patches: DataFrame, root: str, holdout: int = 2023) -> DataFrame:
    """Probability that each patch was under water, from a forest fitted on all years but ``holdout``.

    The model is saved in ``root/model``, and loaded from there if it is
    already.  ``root/metrics`` gets the figures of both splits and of each
    state's held-out patches.
    """
    spark = patches.sparkSession
    nodes = node_inputs(patches).withColumn("target", (F.col("fraction") >= WATER_FRACTION).cast("int"))

    def fit():
        train = nodes.where((F.col("year") != holdout) & F.col("target").isNotNull())
        rows = steady_rows(train.withColumn("weight", balanced_weight(train, "target")), "patch_id")
        return RandomForestClassifier(labelCol="target", weightCol="weight", numTrees=60, maxDepth=8, minInstancesPerNode=3, seed=SEED).fit(
            assembled(rows, NODE_INPUTS))

    model = fitted(spark, f"{root}/model", NODE_INPUTS, fit)
    scored = model.transform(assembled(nodes, NODE_INPUTS)).select(
        "patch_id", "state", "year", _split(holdout), "target", vector_to_array("probability")[1].alias("probability"))
    scored = materialize(scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))
    slices = F.when(F.col("split") == "train", F.array(F.lit("train"))).otherwise(F.array(F.lit("validation"), F.concat(F.lit("validation:"), "state")))
    classification_figures(scored.where("target is not null").withColumn("slice", F.explode(slices)), ["slice"]).write.mode("overwrite").parquet(f"{root}/metrics")
    return scored


def regress_nodes(patches: DataFrame, root: str, holdout: int = 2022) -> DataFrame:
    """Predicted share of each patch that was under water, from a forest fitted on all years but ``holdout``.

    ``root/model`` and ``root/metrics`` hold the model and its errors on held-out patches.
    """
    spark = patches.sparkSession
    nodes = node_inputs(patches)

    def fit():
        train = nodes.where((F.col("year") != holdout) & F.col("fraction").isNotNull())
        rows = steady_rows(train.withColumn("label", exact(F.col("fraction"))), "patch_id")
        return RandomForestRegressor(numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=SEED).fit(assembled(rows, NODE_INPUTS))

    model = fitted(spark, f"{root}/model", NODE_INPUTS, fit)
    scored = materialize(model.transform(assembled(nodes, NODE_INPUTS)).select(
        "patch_id", "state", "year", _split(holdout), F.col("fraction").alias("target_fraction"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("prediction"))).alias("predicted_fraction")))
    held_out = scored.where("split = 'validation' and target_fraction is not null")
    metrics.regression_metrics(held_out, "target_fraction", "predicted_fraction").write.mode("overwrite").parquet(f"{root}/metrics")
    return scored


def classification_figures(scored: DataFrame, by: list[str]) -> DataFrame:
    """Per group: rows, hits and misses, ratios that follow from them, and ranking figures.

    ``scored`` has ``target``, ``probability`` and ``prediction``.
    """
    counts = metrics.binary_counts(scored, "target", "prediction", by)
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    return counts.join(metrics.ranking_metrics(scored, "target", "probability", by), by).select(
        *by, (tp + fp + fn + tn).alias("rows"), (tp + fn).alias("event_rows"), "tp", "fp", "fn", "tn", ratio(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"), ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"), "roc_auc", "average_precision")


class Experiment(NamedTuple):
    """Rows to validate on and to train on, and columns that the models may not see."""
    name: str
    validation: Column
    train: Column
    hidden: tuple[str, ...] = ()


def pooled_experiments() -> list[Experiment]:
    last = F.col("year") == 2023
    return [Experiment("year_holdout", last, ~last), Experiment("without_prediction", last, ~last, ("pred_fraction",)),
            Experiment("cross_state", F.col("state") == "Odisha", F.col("state").isin("Assam", "Kerala"))]


NO_FEATURES = ("patch_id", "year", "chunk_id", "local_patch", "label_fraction")


def shared_features(patches: DataFrame) -> list[str]:
    """Numeric columns that hold a value in every state, in table order."""
    numeric = [c for c, t in patches.dtypes if t in ("tinyint", "smallint", "int", "bigint", "float", "double") and c not in NO_FEATURES]
    held = patches.groupBy("state").agg(*[F.count(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(c) for c in numeric])
    least = held.agg(*[F.min(c).alias(c) for c in numeric]).first()
    return [c for c in numeric if least[c]]


def compare_models(patches: DataFrame, root: str, experiments: list[Experiment] | None = None) -> DataFrame:
    """Fit a forest and boosted trees in every experiment and compare them on all validation rows.

    Below ``root``: ``models`` with one model per experiment and kind, reused as
    long as the ordered features stay the same; ``predictions`` of every
    validation row; ``importance`` of every feature; and ``splits``, the sizes
    of both sides of each experiment.
    """
    spark, experiments = patches.sparkSession, experiments or pooled_experiments()
    shared = shared_features(patches)
    states = sorted(r.state for r in patches.select("state").distinct().collect())
    truth = F.when(~F.isnan("pred_fraction"), F.col("pred_fraction"))
    rows = steady_rows(patches.select(
        "patch_id", "state", "year", (F.coalesce(truth, F.col("label_fraction").cast("double")) >= EVENT_FRACTION).cast("int").alias("target"),
        *[(F.col("state") == s).cast("double").alias(f"state_{s}") for s in states], *[finite(c).alias(c) for c in shared]), "patch_id")
    kinds = {"random_forest": RandomForestClassifier(numTrees=60, maxDepth=8, minInstancesPerNode=3, seed=SEED),
             "boosted_trees": GBTClassifier(maxIter=25, maxDepth=4, stepSize=0.15, seed=SEED)}
    scored, weights, splits = [], [], []
    for experiment in experiments:
        features = [f"state_{s}" for s in states] + [c for c in shared if c not in experiment.hidden]
        train, validation = rows.where(experiment.train), assembled(rows.where(experiment.validation), features)
        splits += [part.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("target"), F.lit(0)).alias("event_rows")).select(
            F.lit(experiment.name).alias("experiment"), F.lit(side).alias("split"), "*") for side, part in (("train", train), ("validation", validation))]
        weighted = None
        for kind, estimator in kinds.items():
            def fit():
                nonlocal weighted
                if weighted is None:
                    weighted = assembled(train.withColumn("weight", balanced_weight(train, "target")), features).cache()
                return estimator.setParams(labelCol="target", weightCol="weight").fit(weighted)

            model = fitted(spark, f"{root}/models/{experiment.name}/{kind}", features, fit)
            names = F.lit(experiment.name).alias("experiment"), F.lit(kind).alias("model")
            scored.append(model.transform(validation).select(*names, "patch_id", "target", vector_to_array("probability")[1].alias("probability")))
            weights += [(experiment.name, kind, feature, weight) for feature, weight in importance(model, features)]
        if weighted is not None:
            weighted.unpersist()
    _union(scored).withColumn("prediction", (F.col("probability") >= 0.5).cast("int")).write.mode("overwrite").parquet(f"{root}/predictions")
    _union(splits).write.mode("overwrite").parquet(f"{root}/splits")
    spark.createDataFrame(weights, "experiment string, model string, feature string, importance double").write.mode("overwrite").parquet(f"{root}/importance")
    figures = classification_figures(spark.read.parquet(f"{root}/predictions"), ["experiment", "model"])
    sizes = spark.read.parquet(f"{root}/splits").where("split = 'train'").select("experiment", F.col("rows").alias("train_rows"))
    return figures.join(sizes, "experiment").select(
        "experiment", "model", "train_rows", F.col("rows").alias("validation_rows"), "event_rows", "tp", "fp", "fn", "tn",
        "accuracy", "precision", "recall", "f1", "roc_auc", "average_precision")


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole
