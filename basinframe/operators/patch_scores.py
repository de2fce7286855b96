"""Scores of stored water probabilities, and map tables of the share under water."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.operators.patches import AREA, PATCH_SIZE
from basinframe.operators.quantiles import exact_quantile

EVENT_FRACTION = 0.02
SMOOTH_DICE, SMOOTH_IOU, CLIP = 1.0, 1e-6, 1e-7
LEAST_SCALE = 0.1


def score_predictions(patches: DataFrame, size: int = PATCH_SIZE * PATCH_SIZE) -> DataFrame:
    """One row per patch: ``status`` and, where that is ``ok``, how well ``probability`` fits ``mask``.

    Pixels are exploded and added up per patch before anything is shuffled.
    """
    lengths = (F.coalesce(F.size("mask"), F.lit(-1)) == size) & (F.coalesce(F.size("probability"), F.lit(-1)) == size)
    shape = F.when(F.col("probability").isNull(), "unscored").when(~lengths, "bad_length").otherwise("ok")
    pairs = F.when(shape == "ok", F.arrays_zip("mask", "probability"))
    pixels = patches.select("patch_id", "state", "year", shape.alias("shape"), F.explode_outer(pairs).alias("p")).select(
        "patch_id", "state", "year", "shape", F.col("p.mask").cast("double").alias("y"), F.col("p.probability").cast("double").alias("p"))
    y, p = F.col("y"), F.col("p")
    sound = F.coalesce(((y == 0) | (y == 1)) & (p >= 0) & (p <= 1), F.lit(False))
    h, q = (p > 0.5).cast("double"), F.greatest(F.lit(CLIP), F.least(F.lit(1 - CLIP), p))
    entropy = -F.log(F.when(y == 1, q).otherwise(1 - q))
    sums = pixels.groupBy("patch_id", "state", "year", "shape").agg(
        F.min(sound).alias("sound"), F.sum("y").alias("y"), F.sum("p").alias("p"), F.sum(y * p).alias("yp"), F.sum(h).alias("h"),
        F.sum(y * h).alias("yh"), F.sum((h == y).cast("double")).alias("same"), F.sum(entropy).alias("entropy"))
    status = F.when((F.col("shape") == "ok") & ~F.col("sound"), "bad_value").otherwise(F.col("shape"))
    dice = (2 * F.col("yp") + SMOOTH_DICE) / (F.col("y") + F.col("p") + SMOOTH_DICE)
    figures = {
        "label_fraction": F.col("y") / size, "pred_fraction": F.col("p") / size, "is_event": (F.col("p") / size >= EVENT_FRACTION).cast("int"),
        "dice": dice, "iou": (F.col("yh") + SMOOTH_IOU) / (F.col("y") + F.col("h") - F.col("yh") + SMOOTH_IOU),
        "accuracy": F.col("same") / size, "loss": F.col("entropy") / size + 1 - dice}
    return sums.select("patch_id", "state", "year", status.alias("status"), *[F.when(status == "ok", c).alias(name) for name, c in figures.items()])


def yearly_scores(scores: DataFrame) -> DataFrame:
    """Per state and year: scored patches and the means of their fractions and of ``is_event``."""
    return scores.where("status = 'ok'").groupBy("state", "year").agg(F.count(F.lit(1)).alias("patches"), *[
        F.avg(c).alias(c) for c in ("label_fraction", "pred_fraction", "is_event")])


def patch_map(patches: DataFrame, size: int = PATCH_SIZE) -> DataFrame:
    """Every cell of each area's patch grid with the share under water, null where no patch lies.

    ``scale_max`` is the state's upper colour limit: the 98th percentile of all
    its patches, at least 0.1.  Of several patches in a cell the highest id counts.
    """
    known = patches.withColumn("fraction", F.when(~F.isnan("label_fraction"), F.col("label_fraction").cast("double")))
    limits = exact_quantile(known, ["state"], "fraction", 0.98, "limit")
    cells = (known.where((F.col("row_px") >= 0) & (F.col("col_px") >= 0))
             .groupBy(*AREA, F.floor(F.col("row_px") / size).cast("int").alias("grid_row"), F.floor(F.col("col_px") / size).cast("int").alias("grid_col"))
             .agg(F.max(F.struct("patch_id", "fraction"))["fraction"].alias("fraction")))
    grid = (cells.groupBy(*AREA).agg(F.max("grid_row").alias("rows"), F.max("grid_col").alias("cols"))
            .select(*AREA, "cols", F.explode(F.sequence(F.lit(0), "rows")).alias("grid_row"))
            .select(*AREA, "grid_row", F.explode(F.sequence(F.lit(0), "cols")).alias("grid_col")))
    return (grid.join(cells, [*AREA, "grid_row", "grid_col"], "left").join(limits, "state", "left")
            .select(*AREA, "grid_row", "grid_col", "fraction", F.greatest(F.lit(LEAST_SCALE), F.col("limit")).alias("scale_max")))
