"""Risk of event days: no year's own events are used, row order is without effect, and held-out years are told apart."""

import pytest
from pyspark.sql import functions as F

from basinframe.operators import event_risk
from basinframe.plans import hydrology
from basinframe.sources.tables import read_events


@pytest.fixture(scope="module")
def inputs(spark, tables_root):
    tables = f"{tables_root}/sf0.01"
    return hydrology.rainfall_daily(spark, tables).cache(), hydrology.river_daily(spark, tables).cache(), read_events(spark, tables)


def test_risk_of_a_year_does_not_depend_on_its_events(spark, inputs, tmp_path):
    rain, river, events = inputs
    first = event_risk.event_day_risk(rain, river, events, str(tmp_path / "a")).toPandas()
    assert len(first) == rain.count() and first.probability.between(0, 1).all()
    figures = spark.read.parquet(str(tmp_path / "a/metrics")).toPandas()
    assert set(figures.year) == set(first.date.map(lambda d: d.year))
    order = first.probability.rank()
    hits = first.target == 1
    area = (order[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / (hits.sum() * (~hits).sum())
    assert area >= 0.85

    moved = events.where("year <> 2021")
    second = event_risk.event_day_risk(rain.orderBy(F.rand(5)).repartition(3), river.repartition(5), moved, str(tmp_path / "b")).toPandas()
    both = first.merge(second, on=["state", "district", "date"])
    same = both[both.date.map(lambda d: d.year) == 2021]
    assert len(same) and (same.probability_x == same.probability_y).all() and same.target_y.sum() == 0


def test_single_year_has_no_risk_and_rivers_are_optional(spark, tmp_path):
    rain = spark.sql("SELECT 'S' AS state, 'D' AS district, date'2020-01-01' + CAST(id AS INT) AS date, CAST(id AS DOUBLE) AS rainfall_mm FROM range(5)")
    river = spark.createDataFrame([], "state string, district string, date date, river_measure_type string, river_daily_mean double")
    events = spark.sql("SELECT 1 AS event_no, 'S' AS state, 2020 AS year, date'2020-01-02' AS start_date, date'2020-01-03' AS end_date")
    found = event_risk.event_day_risk(rain, river, events, str(tmp_path / "r")).orderBy("date").collect()
    assert [(r.target, r.probability, r.prediction) for r in found] == [(t, None, None) for t in (0, 1, 1, 0, 0)]
    assert [r.rain_3_days for r in event_risk.risk_inputs(rain, river).orderBy("date").collect()] == [0, 1, 3, 6, 9]
