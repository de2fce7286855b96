"""Jobs on stored patch tables: the patch graph, models on it, scores of predictions and map tables.

Jobs that keep models or tables write them below ``root``.  Give a lasting
folder to reuse them in later runs; without one each run takes a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import patch_models, patch_scores
from basinframe.operators.packed_patches import CHANNELS, PatchArchive
from basinframe.operators.stored_patches import GraphArchive
from basinframe.session import share_package
from basinframe.sources.folders import new_folder
from basinframe.sources.tables import read_events, read_table


def graph_archive(spark: SparkSession, tables: str, root: str | None = None, force: tuple[str, ...] = ()) -> DataFrame:
    """Numbered patches of every state with their grid cells, neighbours and scaled features."""
    archive = GraphArchive(spark, root or new_folder(spark, "patch-graph"))
    archive.complete(read_table(spark, tables, "patch_rows"), force)
    return archive.checked_nodes().select("patch_id", "state", "node_id", "grid_row", "grid_col", "neighbours", "features")


def node_classifier(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Whether each patch was under water, judged by a model that never saw 2023."""
    return patch_models.classify_nodes(read_table(spark, tables, "patch_rows"), root or new_folder(spark, "node-classifier"))


def node_regressor(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """What share of each patch was under water, judged by a model that never saw 2022."""
    return patch_models.regress_nodes(read_table(spark, tables, "patch_rows"), root or new_folder(spark, "node-regressor"))


def pooled_experiments(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Two tree models compared on held-out years and a held-out state."""
    return patch_models.compare_models(read_table(spark, tables, "patch_rows"), root or new_folder(spark, "experiments"))


def score_predictions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Fit of stored water probabilities to their masks, patch by patch.

    ``root`` gets all ``scores``, a ``quarantine`` of unusable patches and ``yearly`` means per state.
    """
    root = root or new_folder(spark, "scores")
    patch_scores.score_predictions(read_table(spark, tables, "scored_patches")).write.mode("overwrite").parquet(f"{root}/scores")
    scores = spark.read.parquet(f"{root}/scores")
    scores.where("status <> 'ok'").select("patch_id", "state", "year", "status").write.mode("overwrite").parquet(f"{root}/quarantine")
    patch_scores.yearly_scores(scores).write.mode("overwrite").parquet(f"{root}/yearly")
    return scores


def patch_map(spark: SparkSession, tables: str) -> DataFrame:
    """Share under water on every cell of each area's patch grid."""
    return patch_scores.patch_map(read_table(spark, tables, "patch_rows"))


def patch_archive(spark: SparkSession, tables: str, root: str | None = None, force: tuple[tuple[str, int, str], ...] = ()) -> DataFrame:
    """Radar, optical and elevation scenes cut into packed 128-pixel patches with water masks.

    Areas that ``root`` holds already are not packed again, unless named in ``force`` by state, year and area.
    """
    share_package(spark)
    archive = PatchArchive(spark, root or new_folder(spark, "packed-patches"))
    archive.complete(read_table(spark, tables, "wide_scenes"), read_table(spark, tables, "wide_pixels"), read_events(spark, tables), force)
    return archive.patches().select("state", "year", "area", "row_px", "col_px", "label_fraction", *CHANNELS, "mask")


GRAPH_ARCHIVE_SQL = """
WITH chunks AS (
  SELECT state, year, area, chunk_id, count(row_px) = 0 OR count(col_px) = 0 AS listed FROM patch_rows GROUP BY ALL
),
placed AS (
  SELECT p.*, CASE WHEN listed THEN local_patch WHEN col_px IS NOT NULL THEN row_px END AS r,
         CASE WHEN listed AND local_patch IS NOT NULL THEN 0 WHEN NOT listed AND row_px IS NOT NULL THEN col_px END AS c
  FROM patch_rows p JOIN chunks USING (state, year, area, chunk_id)
),
ranked AS (
  SELECT patch_id, state, year, area,
         row_number() OVER (PARTITION BY state ORDER BY year, area, chunk_id, local_patch, patch_id) - 1 AS node_id,
         CASE WHEN r IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY state, year, area ORDER BY r NULLS LAST) - 1 AS INT) END AS grid_row,
         CASE WHEN c IS NOT NULL THEN CAST(dense_rank() OVER (PARTITION BY state, year, area ORDER BY c NULLS LAST) - 1 AS INT) END AS grid_col
  FROM placed
),
near AS (
  SELECT a.patch_id, count(*) AS neighbours
  FROM ranked a JOIN ranked b ON a.state = b.state AND a.year = b.year AND a.area = b.area
   AND abs(a.grid_row - b.grid_row) <= 1 AND abs(a.grid_col - b.grid_col) <= 1
   AND (a.grid_row <> b.grid_row OR a.grid_col <> b.grid_col)
  GROUP BY ALL
),
long AS (
  SELECT patch_id, state, feature, v FROM patch_rows UNPIVOT INCLUDE NULLS (v FOR feature IN (
    vv_pre_mean, vh_pre_mean, vv_change_mean, vh_change_mean, vh_change_std, ndwi_event_mean, elevation_mean, elevation_std))
),
clean AS (SELECT patch_id, state, feature, CASE WHEN isfinite(v) THEN v ELSE 0 END AS v FROM long),
scaled AS (
  SELECT patch_id, feature, (v - avg(v) OVER s) / CASE WHEN stddev_pop(v) OVER s > 0 THEN stddev_pop(v) OVER s ELSE 1 END AS v
  FROM clean WINDOW s AS (PARTITION BY state, feature)
)
SELECT patch_id, state, node_id, grid_row, grid_col, coalesce(neighbours, 0) AS neighbours,
       list(v ORDER BY list_position(['vv_pre_mean', 'vh_pre_mean', 'vv_change_mean', 'vh_change_mean', 'vh_change_std',
                                      'ndwi_event_mean', 'elevation_mean', 'elevation_std'], feature)) AS features
FROM ranked LEFT JOIN near USING (patch_id) JOIN scaled USING (patch_id)
GROUP BY ALL
"""

SCORE_PREDICTIONS_SQL = """
WITH pixels AS (
  SELECT patch_id, CAST(unnest(mask) AS DOUBLE) AS y, CAST(unnest(probability) AS DOUBLE) AS p
  FROM scored_patches WHERE len(mask) = 16384 AND len(probability) = 16384
),
sums AS (
  SELECT patch_id, bool_and(coalesce(y IN (0, 1) AND p >= 0 AND p <= 1 AND NOT isnan(p), false)) AS sound, sum(y) AS y, sum(p) AS p, sum(y * p) AS yp,
         sum(CAST(p > 0.5 AS INT)) AS h, sum(y * CAST(p > 0.5 AS INT)) AS yh, avg(CAST(CAST(p > 0.5 AS INT) = y AS INT)) AS accuracy,
         avg(-(y * ln(greatest(1e-7, least(1 - 1e-7, p))) + (1 - y) * ln(1 - greatest(1e-7, least(1 - 1e-7, p))))) AS entropy
  FROM pixels GROUP BY patch_id
)
SELECT s.patch_id, s.state, s.year,
       CASE WHEN probability IS NULL THEN 'unscored' WHEN t.patch_id IS NULL THEN 'bad_length' WHEN NOT sound THEN 'bad_value' ELSE 'ok' END AS status,
       CASE WHEN sound THEN y / 16384 END AS label_fraction, CASE WHEN sound THEN p / 16384 END AS pred_fraction,
       CASE WHEN sound THEN CAST(p / 16384 >= 0.02 AS INT) END AS is_event,
       CASE WHEN sound THEN (2 * yp + 1) / (y + p + 1) END AS dice,
       CASE WHEN sound THEN (yh + 1e-6) / (y + h - yh + 1e-6) END AS iou, CASE WHEN sound THEN accuracy END AS accuracy,
       CASE WHEN sound THEN entropy + 1 - (2 * yp + 1) / (y + p + 1) END AS loss
FROM scored_patches s LEFT JOIN sums t USING (patch_id)
"""

PATCH_MAP_SQL = """
WITH known AS (SELECT *, CASE WHEN NOT isnan(label_fraction) THEN CAST(label_fraction AS DOUBLE) END AS fraction FROM patch_rows),
cells AS (
  SELECT state, year, area, row_px // 128 AS grid_row, col_px // 128 AS grid_col, arg_max({'f': fraction}, patch_id).f AS fraction
  FROM known WHERE row_px >= 0 AND col_px >= 0 GROUP BY ALL
),
spans AS (SELECT state, year, area, max(grid_row) AS rows, max(grid_col) AS cols FROM cells GROUP BY ALL),
lines AS (SELECT state, year, area, cols, CAST(unnest(range(rows + 1)) AS INT) AS grid_row FROM spans),
grid AS (SELECT state, year, area, grid_row, CAST(unnest(range(cols + 1)) AS INT) AS grid_col FROM lines),
limits AS (SELECT state, greatest(0.1, quantile_cont(fraction, 0.98)) AS scale_max FROM known GROUP BY state)
SELECT state, year, area, grid_row, grid_col, fraction, scale_max
FROM grid LEFT JOIN cells USING (state, year, area, grid_row, grid_col) LEFT JOIN limits USING (state)
"""
