"""Scene catalogue: stages against the flood event, representative and
best-covered scenes, and the per-year scene inventory.

The catalogue holds one row per scene file, so these operators work on a
table the size of the file listing; pixels are never read here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.functions import scene_names as sn
from basinframe.operators.panel import event_calendar
from basinframe.operators.sizing import materialize

STAGES = ("pre", "flood", "post")
ALL_STAGES = ("pre", "flood", "post", "window", "unknown")
SCENE_SENSORS = ("S1", "S2")


def listed_scenes(scenes: DataFrame) -> DataFrame:
    """Radar and optical scene files as listed: ``.tif`` in path order, then ``.tiff``."""
    p = F.col("path")
    rank = F.when(p.endswith(".tif"), 0).when(p.endswith(".tiff"), 1)
    return (scenes.filter(F.col("sensor").isin(*SCENE_SENSORS) & rank.isNotNull())
            .withColumn("listing", F.struct(rank.alias("ext_rank"), p.alias("path"))))


def classify_scenes(scenes: DataFrame, events: DataFrame) -> DataFrame:
    """Each listed scene with its window, stage, event overlap and distances to the event.

    The result has one row per scene file and is read by several selections,
    so it is checkpointed once; the parsed window dates are checkpointed
    before the stage rules use them, which keeps each generated method small.
    """
    ev = event_calendar(events).select("state", "year", F.col("start_date").alias("event_start"),
                                       F.col("end_date").alias("event_end"))
    s = listed_scenes(scenes).join(F.broadcast(ev), ["state", "year"], "left")
    start, end = sn.window_dates(F.col("path"), F.col("year"))
    s = materialize(s.withColumns({"win_start": start, "win_end": end}))
    w0, w1, e0, e1 = (F.col(c) for c in ("win_start", "win_end", "event_start", "event_end"))
    before, after = sn.event_gaps(w0, w1, e0, e1)
    return materialize(s.withColumns({
        "stage": sn.scene_stage(F.col("path"), w0, w1, e0, e1),
        "overlap_days": sn.overlap_days(w0, w1, e0, e1),
        "pre_distance": sn.gap_distance(before),
        "post_distance": sn.gap_distance(after),
    }))


def representative_scenes(classified: DataFrame) -> DataFrame:
    """Nearest pre-event, most-overlapping flood and nearest post-event scene per area and sensor.

    Ties go to listing order.  One row per ``(state, year, area, sensor, stage)``.
    """
    score = (F.when(F.col("stage") == "pre", F.col("pre_distance"))
              .when(F.col("stage") == "flood", -F.col("overlap_days"))
              .when(F.col("stage") == "post", F.col("post_distance")))
    picked = (classified.filter(F.col("stage").isin(*STAGES))
              .groupBy("state", "year", "area", "sensor", "stage")
              .agg(F.min_by(F.struct("scene_id", "path"), F.struct(score, F.col("listing"))).alias("p")))
    return picked.select("state", "year", "area", "sensor", "stage",
                         F.col("p.scene_id").alias("scene_id"), F.col("p.path").alias("path"))


def best_coverage_scenes(classified: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per area, sensor and stage the scene with the highest valid coverage.

    Ties go to listing order; a stage without any covered scene falls back to
    the representative scene with coverage 0.
    """
    cov = classified.filter(F.col("stage").isin(*STAGES)).join(coverage, "scene_id", "left")
    # Highest coverage first; equal coverage keeps the earliest listed scene.
    best = (cov.filter(F.col("coverage").isNotNull())
            .groupBy("state", "year", "area", "sensor", "stage")
            .agg(F.min_by(F.struct("scene_id", "path", "coverage"),
                          F.struct((-F.col("coverage")).alias("c"), F.col("listing"))).alias("b")))
    rep = representative_scenes(classified)
    keys = ["state", "year", "area", "sensor", "stage"]
    j = rep.join(best, keys, "full")
    return j.select(*keys,
                    F.coalesce(F.col("b.scene_id"), F.col("scene_id")).alias("scene_id"),
                    F.coalesce(F.col("b.path"), F.col("path")).alias("path"),
                    F.coalesce(F.col("b.coverage"), F.lit(0.0)).alias("coverage"),
                    F.when(F.col("b.scene_id").isNull(), F.lit("representative"))
                     .otherwise(F.lit("best_coverage")).alias("chosen_by"))


def scene_inventory(classified: DataFrame, events: DataFrame) -> DataFrame:
    """Scene counts by stage per state, event year and sensor, with the representative scenes.

    Every state and year of the event calendar appears for each sensor, with
    zero counts when it has no scenes.
    """
    keys = event_calendar(events).select(
        "state", "year", F.explode(F.array(*[F.lit(s) for s in SCENE_SENSORS])).alias("sensor"))
    counts = classified.groupBy("state", "year", "sensor").agg(
        *[F.count_if(F.col("stage") == st).alias(f"{st}_scenes") for st in ALL_STAGES])
    rep = representative_scenes(classified).groupBy("state", "year", "sensor").agg(
        *[F.sort_array(F.collect_list(F.when(F.col("stage") == st, F.col("scene_id")))).alias(f"{st}_chosen")
          for st in STAGES])
    out = keys.join(counts, ["state", "year", "sensor"], "left").join(rep, ["state", "year", "sensor"], "left")
    return out.fillna(0, subset=[f"{st}_scenes" for st in ALL_STAGES])
