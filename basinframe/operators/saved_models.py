"""Tree models that give the same result for the same rows, saved with the features they know.

Rows are dealt to partitions by their key and sorted there, and as many
partitions are made as the rows need, not as the cluster has cores.
Weights and targets are rounded to binary fractions, whose sums do not depend
on the order in which they are taken.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.operators.sizing import materialize
from basinframe.sources.folders import finished

ROWS_PER_PARTITION = 100_000
LEAST_PARTITIONS = 4


def exact(value: Column) -> Column:
    """Rounded to 1 / 65536."""
    return F.round(value * 65536) / 65536


def balanced_weight(rows: DataFrame, target: str) -> Column:
    """Weights that let both classes of a 0/1 target count the same, 1 on average."""
    counts = {r[0]: r[1] for r in rows.groupBy(target).count().collect()}
    total = sum(counts.values())
    weight = F.lit(1.0)
    for value, count in counts.items():
        weight = F.when(F.col(target) == value, total / (len(counts) * count)).otherwise(weight)
    return exact(weight)


def assembled(rows: DataFrame, features: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol="features").transform(rows)


def steady_rows(rows: DataFrame, key: str) -> DataFrame:
    """The rows in an order and division that depend on their keys alone."""
    rows = materialize(rows)
    return materialize(rows.repartition(LEAST_PARTITIONS + rows.count() // ROWS_PER_PARTITION, F.col(key)).sortWithinPartitions(key))


def _known_features(spark: SparkSession, path: str) -> list[str]:
    return [r.feature for r in spark.read.schema("place int, feature string").json(f"{path}/features").orderBy("place").collect()]


def fitted(spark: SparkSession, path: str, features: list[str], fit: Callable[[], Model]) -> PipelineModel:
    """The model saved at ``path`` if it knows exactly these features in this order, else a new one, saved there."""
    if finished(spark, f"{path}/features") and _known_features(spark, path) == features:
        return PipelineModel.load(f"{path}/model")
    model = PipelineModel(stages=[fit()])
    model.write().overwrite().save(f"{path}/model")
    # The list is written last: a run that stops before it leaves no model that would be taken for whole.
    spark.createDataFrame(list(enumerate(features)), "place int, feature string").coalesce(1).write.mode("overwrite").json(f"{path}/features")
    return model


def importance(model: PipelineModel, features: list[str]) -> list[tuple[str, float]]:
    return list(zip(features, model.stages[-1].featureImportances.toArray().tolist()))
