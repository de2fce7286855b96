"""Risk of every district and day to lie in a water event, judged by models that never saw that year."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinframe.operators.panel import event_days
from basinframe.operators.patch_models import SEED, classification_figures
from basinframe.operators.saved_models import assembled, balanced_weight, exact, fitted, steady_rows
from basinframe.operators.sizing import checked_broadcast, materialize
from basinframe.sources.hydro import DISCHARGE, LEVEL

KEY = ["state", "district", "date"]
RAIN_DAYS = (3, 7, 14, 30)
MEASURES = {"level": LEVEL, "discharge": DISCHARGE}
# Days for which a river reading stands where none has come since, and over which its usual height is taken.
READING_LASTS, USUAL = 7, 90
INPUTS = ["rainfall_mm", *[f"rain_{n}_days" for n in RAIN_DAYS], *[f"{m}{part}" for m in MEASURES for part in ("", "_rise", "_known")],
          "season_sin", "season_cos", "state_code", "district_code"]
# Both classes are known to the model even where training rows have only one.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def risk_inputs(rain_daily: DataFrame, river_daily: DataFrame) -> DataFrame:
    """One row per district and day of ``rain_daily`` with rain and river figures up to that day.

    River readings of days without rain figures count for the days after them.
    Figures are rounded, which hides in which order their sums were taken.
    """
    river = river_daily.groupBy(*KEY).agg(*[F.max(F.when(F.col("river_measure_type") == kind, exact(F.col("river_daily_mean")))).alias(name)
                                            for name, kind in MEASURES.items()])
    days = rain_daily.select(*KEY, exact(F.col("rainfall_mm")).alias("rainfall_mm"), F.lit(True).alias("wanted")).join(river, KEY, "full")
    series = Window.partitionBy("state", "district").orderBy(F.unix_date("date"))
    figures = {f"rain_{n}_days": exact(F.coalesce(F.sum("rainfall_mm").over(series.rangeBetween(1 - n, 0)), F.lit(0.0))) for n in RAIN_DAYS}
    for name in MEASURES:
        newest = F.last(name, ignorenulls=True).over(series.rangeBetween(1 - READING_LASTS, 0))
        figures[f"{name}_rise"] = exact(F.coalesce(newest - F.avg(name).over(series.rangeBetween(1 - USUAL, 0)), F.lit(0.0)))
        figures[f"{name}_known"] = newest.isNotNull().cast("double")
        figures[f"{name}_newest"] = F.coalesce(newest, F.lit(0.0))
    turn = F.dayofyear("date") * (2 * 3.141592653589793 / 365.25)
    return (days.withColumns(figures).where("wanted").drop(*MEASURES).withColumnsRenamed({f"{m}_newest": m for m in MEASURES})
            .withColumns({"rainfall_mm": F.coalesce("rainfall_mm", F.lit(0.0)), "season_sin": exact(F.sin(turn)), "season_cos": exact(F.cos(turn)),
                          "state_code": F.pmod(F.xxhash64("state"), F.lit(65536)).cast("double"),
                          "district_code": F.pmod(F.xxhash64("state", "district"), F.lit(65536)).cast("double")})
            .select(*KEY, *INPUTS))


def event_day_risk(rain_daily: DataFrame, river_daily: DataFrame, events: DataFrame, root: str) -> DataFrame:
    """``probability`` that each district and day lies in an event of its state, and whether it does, ``target``.

    Every calendar year is judged by a forest fitted on all rows of all other
    years; with a single year there is none, and the probability is null.
    ``root/models`` keeps one model a year, reused as long as its inputs stay
    the same; ``root/metrics`` gets the figures of each year.
    """
    spark = rain_daily.sparkSession
    inside = event_days(events).select("state", "date", F.lit(1).alias("target"))
    rows = (risk_inputs(rain_daily, river_daily).join(checked_broadcast(inside), ["state", "date"], "left")
            .withColumns({"target": F.coalesce("target", F.lit(0)), "year": F.year("date"), "place": F.concat_ws("|", *KEY)}))
    rows = steady_rows(rows, "place")
    years = sorted(r.year for r in rows.select("year").distinct().collect())
    scored = rows.select(*KEY, "year", "target", F.lit(None).cast("double").alias("probability")).where(F.lit(len(years) == 1))
    for year in years if len(years) > 1 else []:
        def fit():
            train = rows.where(F.col("year") != year)
            train = train.withColumns({"weight": balanced_weight(train, "target")}).withColumn("label", F.col("target").alias("label", metadata=TWO_CLASSES))
            return RandomForestClassifier(weightCol="weight", numTrees=40, maxDepth=8, minInstancesPerNode=10, seed=SEED).fit(assembled(train, INPUTS))

        model = fitted(spark, f"{root}/models/{year}", INPUTS, fit)
        judged = model.transform(assembled(rows.where(F.col("year") == year), INPUTS))
        scored = scored.union(judged.select(*KEY, "year", "target", vector_to_array("probability")[1]))
    scored = materialize(scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int")))
    classification_figures(scored.where("probability is not null"), ["year"]).write.mode("overwrite").parquet(f"{root}/metrics")
    return scored.drop("year")
