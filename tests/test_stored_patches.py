"""Patch archive, models on patch tables, scores and maps, on stored tables and small made-up ones."""

import pytest
from pyspark.sql import functions as F

from basinframe.operators import patch_models, patch_scores, saved_models
from basinframe.operators.quantiles import exact_quantile
from basinframe.operators.stored_patches import GraphArchive
from basinframe.plans import stored_patches as jobs
from basinframe.sources.folders import finished, subfolders
from basinframe.sources.tables import read_table
from tests.compare import assert_frames_match, duckdb_frame


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.fixture(scope="module")
def patches(spark, small):
    return read_table(spark, small, "patch_rows")


@pytest.mark.parametrize("job, sql, key", [
    (jobs.graph_archive, jobs.GRAPH_ARCHIVE_SQL, ["patch_id"]),
    (jobs.score_predictions, jobs.SCORE_PREDICTIONS_SQL, ["patch_id"]),
    (jobs.patch_map, jobs.PATCH_MAP_SQL, ["state", "year", "area", "grid_row", "grid_col"])])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_its_statement(spark, tables_root, job, sql, key, scale):
    tables = f"{tables_root}/{scale}"
    assert_frames_match(job(spark, tables), duckdb_frame(tables, sql), key, rel=1e-6)


def patch(number, row, col, state="Kerala", chunk=0, area="A", **others):
    figures = dict.fromkeys(["vh_pre_mean", "vv_change_mean", "vh_change_mean", "vh_change_std", "ndwi_event_mean", "elevation_mean", "elevation_std"], 0.5)
    return {"patch_id": number, "state": state, "year": 2020, "area": area, "chunk_id": chunk, "local_patch": number % 100, "row_px": row, "col_px": col,
            "vv_pre_mean": float(number), "label_fraction": number / 100, "rain_event_mm": 1.0, "river_event_max": None, "pred_fraction": None, **figures, **others}


FIELDS = ("patch_id long, state string, year int, area string, chunk_id int, local_patch int, row_px int, col_px int, vv_pre_mean double, vh_pre_mean double, "
          "vv_change_mean double, vh_change_mean double, vh_change_std double, ndwi_event_mean double, elevation_mean double, elevation_std double, "
          "label_fraction float, rain_event_mm double, river_event_max double, pred_fraction double")


def test_archive_closes_gaps_and_is_completed_by_later_runs(spark, tmp_path):
    """Row 128 is empty in area A, two patches share a cell, chunk 1 has no offsets, one patch has half a place."""
    rows = [patch(1, 0, 0), patch(2, 0, 128), patch(3, 256, 0), patch(4, 256, 0), patch(5, 384, None), patch(6, None, None, chunk=1, area="B"), patch(7, None, None, chunk=1, area="B")]
    archive = GraphArchive(spark, str(tmp_path / "graph"))
    archive.complete(spark.createDataFrame(rows, FIELDS))
    found = {r.patch_id: (r.node_id, r.grid_row, r.grid_col, r.neighbours) for r in archive.checked_nodes().collect()}
    assert found == {1: (0, 0, 0, 3), 2: (1, 0, 1, 3), 3: (2, 1, 0, 2), 4: (3, 1, 0, 2), 5: (4, None, None, 0), 6: (5, 0, 0, 1), 7: (6, 1, 0, 1)}
    assert [tuple(r) for r in archive.manifest().collect()] == [(7, 12, 8, "Kerala")]

    before = archive.nodes().inputFiles()
    more = [{**r, "vv_pre_mean": 9.0} for r in rows] + [patch(8, 0, 0, state="Assam")]
    archive.complete(spark.createDataFrame(more, FIELDS))
    assert set(before) < set(archive.nodes().inputFiles()) and archive.checked_nodes().count() == 8
    archive.complete(spark.createDataFrame(more, FIELDS), force=["Kerala"])
    assert not set(before) & set(archive.nodes().inputFiles())


def test_archive_finds_loose_edge_ends(spark, tmp_path):
    archive = GraphArchive(spark, str(tmp_path / "graph"))
    archive.complete(spark.createDataFrame([patch(1, 0, 0), patch(2, 0, 128)], FIELDS))
    spark.createDataFrame([(0, 77, "Kerala")], GraphArchive.EDGES).write.mode("append").partitionBy("state").parquet(f"{archive.root}/edges")
    with pytest.raises(ValueError, match="1 edge ends"):
        archive.checked_nodes()


def by_id(df, column):
    return {r.patch_id: r[column] for r in df.collect()}


@pytest.mark.parametrize("fit, year, column", [(patch_models.classify_nodes, 2023, "probability"), (patch_models.regress_nodes, 2022, "predicted_fraction")])
def test_held_out_labels_and_row_order_change_nothing(spark, patches, tmp_path, fit, year, column):
    expected = by_id(fit(patches, str(tmp_path / "a")), column)
    changed = patches.withColumn("label_fraction", F.when(F.col("year") == year, 1 - F.col("label_fraction")).otherwise(F.col("label_fraction")).cast("float"))
    found = by_id(fit(changed.orderBy(F.rand(3)).repartition(5), str(tmp_path / "b")), column)
    assert found == pytest.approx(expected, abs=1e-12) and len(found) == patches.count()


def test_models_predict_held_out_years(spark, tables_root, tmp_path):
    rows = read_table(spark, f"{tables_root}/sf0.01", "patch_rows")
    patch_models.classify_nodes(rows, str(tmp_path / "c"))
    figures = {r.slice: r for r in spark.read.parquet(str(tmp_path / "c/metrics")).collect()}
    assert figures["validation"].roc_auc >= 0.8 and {"train", "validation:Kerala"} <= figures.keys()
    scored = patch_models.regress_nodes(rows, str(tmp_path / "r"))
    mean = scored.where("split = 'train'").agg(F.avg("target_fraction")).first()[0]
    errors = scored.where("split = 'validation'").agg(F.avg(F.abs(F.col("target_fraction") - F.col("predicted_fraction"))), F.avg(F.abs(F.col("target_fraction") - mean))).first()
    assert errors[0] < errors[1]


def test_experiments_agree_with_their_written_predictions(spark, patches, tmp_path):
    root = str(tmp_path / "pooled")
    chosen = patch_models.pooled_experiments()[1:]
    found = {(r.experiment, r.model): r for r in patch_models.compare_models(patches, root, chosen).collect()}
    assert found.keys() == {(e, m) for e in ("without_prediction", "cross_state") for m in ("random_forest", "boosted_trees")}
    predictions = spark.read.parquet(f"{root}/predictions").toPandas()
    for (experiment, model), r in found.items():
        some = predictions[(predictions.experiment == experiment) & (predictions.model == model)]
        assert (r.tp, r.fp) == tuple(((some.prediction == 1) & (some.target == t)).sum() for t in (1, 0))
        assert r.tp + r.fn == r.event_rows == (some.target == 1).sum() and r.validation_rows == len(some)
    features = {r.feature for r in spark.read.parquet(f"{root}/importance").where("experiment = 'without_prediction'").collect()}
    assert len(features) == 3 + len(patch_models.shared_features(patches)) - 1
    assert "pred_fraction" not in features and "river_event_max" not in features and "state_Odisha" in features


def test_saved_model_is_reused_only_for_the_same_features(spark, tmp_path):
    from pyspark.ml.regression import LinearRegression
    rows, path, fits = spark.createDataFrame([(float(i), float(i % 3), 2.0 * i) for i in range(20)], "a double, b double, label double"), str(tmp_path / "m"), []

    def fitted(features):
        def fit():
            fits.append(features)
            return LinearRegression().fit(saved_models.assembled(rows, features))
        return saved_models.fitted(spark, path, features, fit)

    for features in (["a", "b"], ["a", "b"], ["b", "a"], ["b", "a"], ["a"]):
        fitted(features)
    assert fits == [["a", "b"], ["b", "a"], ["a"]]


def test_scores_of_one_patch_per_status(spark):
    """Four pixels: hits at the first two, a miss at the third."""
    rows = [(1, "S", 2020, [1, 1, 0, 0], [0.75, 1.0, 0.75, 0.0]), (2, "S", 2020, [1, 1, 0, 0], None), (3, "S", 2020, [1, 1], [0.5, 0.5]),
            (4, "S", 2020, [1, 1, 0, 0], [0.5, 0.5, float("nan"), 0.0]), (5, "S", 2020, [1, 2, 0, 0], [0.5] * 4), (6, "S", 2020, [1, None, 0, 0], [0.5] * 4)]
    scores = patch_scores.score_predictions(spark.createDataFrame(rows, "patch_id long, state string, year int, mask array<byte>, probability array<float>"), size=4)
    found = {r.patch_id: r for r in scores.collect()}
    assert [found[i].status for i in range(1, 7)] == ["ok", "unscored", "bad_length", "bad_value", "bad_value", "bad_value"]
    one = found[1]
    assert (one.label_fraction, one.pred_fraction, one.is_event, one.accuracy) == (0.5, 0.625, 1, 0.75)
    assert one.dice == pytest.approx((2 * 1.75 + 1) / (2 + 2.5 + 1)) and one.iou == pytest.approx(2 / 3, abs=1e-6)
    assert found[3].dice is None and [tuple(r) for r in patch_scores.yearly_scores(scores).collect()] == [("S", 2020, 1, 0.5, 0.625, 1.0)]


def test_map_has_gaps_and_takes_the_highest_id_of_a_cell(spark):
    rows = [patch(1, 0, 0), patch(9, 5, 127), patch(3, 128, 256), patch(40, None, 0), patch(50, -1, 0), patch(2, 0, 128, label_fraction=float("nan"))]
    found = {(r.grid_row, r.grid_col): r.fraction for r in patch_scores.patch_map(spark.createDataFrame(rows, FIELDS)).collect()}
    assert found == pytest.approx({(0, 0): 0.09, (0, 1): None, (0, 2): None, (1, 0): None, (1, 1): None, (1, 2): 0.03})


def test_quantile_interpolates_between_neighbouring_values(spark):
    rows = [("a", float(v)) for v in [1, 2, 4, 100]] + [("b", 5.0)] * 3 + [("c", None)] + [("d", i / 7) for i in range(10_000)]
    found = dict(map(tuple, exact_quantile(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", 0.5, "q").collect()))
    assert found == pytest.approx({"a": 3.0, "b": 5.0, "d": 9999 / 14})


def test_folders_are_found_on_paths_with_a_scheme(spark, tmp_path):
    spark.range(3).withColumn("k", F.col("id")).write.partitionBy("k").parquet(str(tmp_path / "t"))
    assert finished(spark, f"file:{tmp_path}/t") and not finished(spark, f"file:{tmp_path}")
    assert subfolders(spark, f"file:{tmp_path}/t") == ["k=0", "k=1", "k=2"] and subfolders(spark, f"{tmp_path}/none") == []
