"""Model jobs: tree ensembles on the district-day panel, their evaluation, and the risk of every day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import event_risk, models
from basinframe.plans.hydrology import rainfall_daily, river_daily
from basinframe.plans.panel import build_dataset
from basinframe.sources.folders import new_folder
from basinframe.sources.tables import read_events


def training_run(spark: SparkSession, tables: str) -> models.TrainingResult:
    return models.train_flood_models(build_dataset(spark, tables))


def train_models(spark: SparkSession, tables: str) -> DataFrame:
    """Random forest and boosted trees on a temporal split: test-year metrics per model."""
    return training_run(spark, tables).metrics


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Top 40 features per model by importance, with their share of the total."""
    return models.top_importance(training_run(spark, tables).importance)


def sliced_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Test-year figures per model for the whole test set and for each state."""
    return models.sliced_metrics(training_run(spark, tables).predictions)


def event_day_risk(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Probability that each district and day lies in a water event, from models of all other years.

    Models and yearly figures are written below ``root``; give a lasting folder to reuse the models.
    """
    return event_risk.event_day_risk(rainfall_daily(spark, tables), river_daily(spark, tables), read_events(spark, tables),
                                     root or new_folder(spark, "event-risk"))
