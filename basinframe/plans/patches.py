"""Scene selection, flood mask, patch and patch-graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinframe.operators import align, composites, graph, metrics, patch_reports, patches, raster, scenes
from basinframe.operators.sizing import attach
from basinframe.operators.sizing import materialize
from basinframe.plans import hydrology
from basinframe.sources.tables import read_events, read_table


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    return scenes.classify_scenes(read_table(spark, tables, "scenes"), read_events(spark, tables))


def _scene_checks(spark: SparkSession, tables: str) -> raster.SceneChecks:
    return raster.SceneChecks(read_table(spark, tables, "scenes"), read_table(spark, tables, "scene_pixels"))


def _scene_inputs(spark: SparkSession, tables: str) -> tuple[raster.SceneChecks, DataFrame, DataFrame]:
    """Scene checks, classified catalogue and chosen scenes, each with one row per scene file at most."""
    checks, classified = _scene_checks(spark, tables), _classified(spark, tables)
    chosen = materialize(scenes.best_coverage_scenes(classified, raster.valid_coverage(checks)))
    return checks, classified, chosen


def scene_stages(spark: SparkSession, tables: str) -> DataFrame:
    """Each radar and optical scene file with its window, stage and distance to the event."""
    return _classified(spark, tables).select(
        "scene_id", "state", "year", "area", "sensor", "path", "win_start", "win_end", "stage",
        "overlap_days", "pre_distance", "post_distance")


def representative_scene(spark: SparkSession, tables: str) -> DataFrame:
    """Nearest pre-event, most-overlapping flood and nearest post-event scene per area and sensor."""
    return scenes.representative_scenes(_classified(spark, tables))


def best_coverage_scene(spark: SparkSession, tables: str) -> DataFrame:
    """Best-covered scene per area, sensor and stage, falling back to the representative scene."""
    return _scene_inputs(spark, tables)[2]


def scene_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Scene counts by stage and the chosen scenes per state, event year and sensor."""
    return scenes.scene_inventory(_classified(spark, tables), read_events(spark, tables))


def sar_composite(spark: SparkSession, tables: str) -> DataFrame:
    """Per stage and pixel, scaled radar channels averaged over the stage's scenes."""
    return composites.sar_composite(_scene_checks(spark, tables), _classified(spark, tables))


def optical_composite(spark: SparkSession, tables: str) -> DataFrame:
    """Per stage and radar-grid cell, optical reflectance averaged per band, with spectral indices."""
    return composites.optical_composite(_scene_checks(spark, tables), _classified(spark, tables))


def _mask(spark: SparkSession, tables: str):
    checks, _, chosen = _scene_inputs(spark, tables)
    return checks, chosen, patches.flood_mask(checks, chosen)


def flood_mask(spark: SparkSession, tables: str) -> DataFrame:
    """Per pixel of each area: scaled pre and flood radar values, their change and the flood mask."""
    return _mask(spark, tables)[2]


def mask_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Flooded share of each area's mask with its source scenes."""
    _, chosen, mask = _mask(spark, tables)
    return patches.mask_summary(mask, chosen)


def _tiles(spark: SparkSession, tables: str):
    # One row per 128-pixel tile, read by the selection windows and joins
    # below; checkpointing it keeps the pixel aggregate from running again.
    checks, chosen, mask = _mask(spark, tables)
    tiles = materialize(patches.tile_patches(mask, patches.area_grids(checks, chosen)))
    return mask, tiles


def _tile_table(spark: SparkSession, tables: str) -> DataFrame:
    _, tiles = _tiles(spark, tables)
    kept = patches.assign_chunks(patches.select_patches(tiles))
    return tiles.join(kept.select(*patches.AREA, "row", "col", "is_empty_kept", "chunk_id", "local_patch"),
                      patches.AREA + ["row", "col"], "left") \
        .withColumn("kept", F.col("chunk_id").isNotNull()) \
        .fillna(False, subset=["is_empty_kept"])


def tile_patches(spark: SparkSession, tables: str) -> DataFrame:
    """Every full 128-pixel tile with its flood fraction, whether it is kept, and its chunk position."""
    return _tile_table(spark, tables)


def patch_index(spark: SparkSession, tables: str) -> DataFrame:
    """Kept patches per area and chunk, with the area's candidate and kept tile totals."""
    return patch_reports.patch_index(_tile_table(spark, tables))


def fraction_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of kept patches' flood fraction per state and year, quartiles exact."""
    return patch_reports.fraction_describe(_tile_table(spark, tables).filter("kept"))


def most_flooded(spark: SparkSession, tables: str) -> DataFrame:
    """The 16 kept patches with the most flooded pixels."""
    return patch_reports.most_flooded(_tile_table(spark, tables).filter("kept"))


def sampled_positive_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Flood share estimated from up to 50 evenly spaced patches of each chunk, per year and state."""
    return patch_reports.sampled_positive_rate(_tile_table(spark, tables).filter("kept"))


def patch_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per kept patch and channel: mean, population std, min and max of radar layers and mask."""
    mask, tiles = _tiles(spark, tables)
    return patches.patch_stats(mask, patches.select_patches(tiles))


def patch_graph(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised adjacency of kept patches: 8-neighbour edges plus self-loops with GCN weights."""
    _, tiles = _tiles(spark, tables)
    nodes = materialize(patches.patch_nodes(patches.select_patches(tiles)))
    return patches.normalized_adjacency(patches.grid_edges(nodes), nodes)


def _graph(spark: SparkSession, tables: str):
    """Kept patches as nodes with their statistics, and the normalised adjacency."""
    mask, tiles = _tiles(spark, tables)
    kept = patches.select_patches(tiles)
    nodes = materialize(patches.patch_nodes(kept))
    weights = patches.normalized_adjacency(patches.grid_edges(nodes), nodes)
    stats = patches.patch_stats(mask, kept)
    seqs = hydrology.hydro_sequence(spark, tables)
    feats = materialize(graph.node_features(nodes, stats, seqs))
    return nodes, weights, feats


NODE_KEYS = ("node_id", "local_node_id", "year", "row", "col", "grid_row", "grid_col", "sequence_index",
             "flood_fraction")


def graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Graph nodes with standardised patch statistics, flood-fraction target and sequence index."""
    _, _, feats = _graph(spark, tables)
    return graph.standardize(feats, graph.feature_columns(feats, NODE_KEYS))


def graph_propagate(spark: SparkSession, tables: str) -> DataFrame:
    """Two hops of normalised-adjacency propagation of the standardised node features."""
    _, weights, feats = _graph(spark, tables)
    cols = graph.feature_columns(feats, NODE_KEYS)
    return graph.propagate(weights, graph.standardize(feats, cols), cols, hops=2)


def graph_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per state: nodes, edges, areas, years, node id range and node feature width."""
    nodes, weights, feats = _graph(spark, tables)
    return graph.graph_summary(nodes, weights, len(graph.feature_columns(feats, NODE_KEYS)))


def graph_check(spark: SparkSession, tables: str) -> DataFrame:
    """Integrity violations of the patch graph, one count per check."""
    nodes, weights, _ = _graph(spark, tables)
    return graph.graph_check(nodes, weights)


def _aligned(spark: SparkSession, tables: str) -> DataFrame:
    checks, classified, chosen = _scene_inputs(spark, tables)
    dem = attach(raster.dem_normalize(checks), checks.table.select("scene_id", *patches.AREA), ["scene_id"])
    return align.align_layers(composites.sar_composite(checks, classified),
                              composites.optical_composite(checks, classified),
                              dem.drop("scene_id"), patches.flood_mask(checks, chosen))


def align_layers(spark: SparkSession, tables: str) -> DataFrame:
    """Per area pixel: radar and optical stage composites, elevation and flood mask side by side."""
    return _aligned(spark, tables)


def raster_overview(spark: SparkSession, tables: str) -> DataFrame:
    """Every 12th row and column of pre and flood VH, their change, mask, flood NDWI and elevation."""
    return align.raster_overview(_aligned(spark, tables))


def mask_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per area: Dice, IoU and pixel accuracy of the radar flood mask against optical open water."""
    return align.mask_agreement(_aligned(spark, tables))


def patch_features(spark: SparkSession, tables: str) -> DataFrame:
    """Per kept patch: statistics of every aligned layer, flood label and the year's rain and river figures."""
    from basinframe.plans import panel as panel_plans
    kept = _tile_table(spark, tables).filter("kept")
    feats = align.patch_features(_aligned(spark, tables), kept)
    rain = panel_plans.rain_event_features(spark, tables)
    river = panel_plans.river_event_features(spark, tables)
    return align.hydro_attach(feats, rain, river)


def neighbor_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Per state: how well the mean flood fraction of a patch's eight neighbours predicts its own.

    Patches without a kept neighbour are predicted 0.
    """
    _, tiles = _tiles(spark, tables)
    nodes = materialize(patches.patch_nodes(patches.select_patches(tiles)))
    pred = patches.neighbor_mean(patches.grid_edges(nodes), nodes.select("node_id", "flood_fraction"),
                                 ["flood_fraction"])
    pairs = nodes.select("node_id", "state", F.col("flood_fraction").alias("label")).join(
        pred.select("node_id", F.col("flood_fraction_neighbor_mean").alias("prediction")), "node_id")
    return metrics.regression_metrics(pairs, by=["state"])
