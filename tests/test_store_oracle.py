"""Store jobs against their DuckDB restatements on stored listings."""

import os

import pytest

from basinframe.operators import store as operators
from basinframe.plans import store as s
from basinframe.sources.store import event_word
from tests.compare import assert_frames_match, duckdb_frame

CASES = [
    (s.file_catalog, s.FILE_CATALOG_SQL, ["path"]),
    (s.changed_sources, s.CHANGED_SOURCES_SQL, ["path"]),
    (s.validate_chunks, s.VALIDATE_CHUNKS_SQL, ["folder", "chunk_id"]),
    (s.complete_chunks, s.COMPLETE_CHUNKS_SQL, ["folder", "chunk_id"]),
    (s.pending_chunk_rebuilds, s.PENDING_CHUNK_REBUILDS_SQL, ["folder", "chunk_id", "layer"]),
    (s.preferred_layer, s.PREFERRED_LAYER_SQL, ["state", "year", "area", "layer"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, tables_root, scale, job, sql, key):
    tables = os.path.join(tables_root, scale)
    assert_frames_match(job(spark, tables), duckdb_frame(tables, sql), key)


def test_layer_names_follow_the_word_that_the_store_uses(spark):
    layers = ["s1_pre", "s1_surge", "s1_post", "s2_pre", "s2_surge", "s2_post", "dem", "mask"]
    rows = [(f"store/S/2020/A/{layer}_chunk0.npy", 9, [3, 1, 1, 1]) for layer in layers] + [("layers/S/2020/A/s1_surge_composite.npy", 9, [3, 1, 1, 1])]
    listing = spark.createDataFrame(rows, "path string, bytes long, shape array<int>")
    event = event_word(listing)
    assert event == "surge" and event_word(listing.where("path like '%dem%'")) == "event"
    assert [(r.status, r.patches) for r in operators.validate_chunks(listing, event).collect()] == [("valid", 3)]
    assert [(r.chunk_id, r.has_s2, r.has_meta) for r in operators.complete_chunks(listing, event).collect()] == [(0, True, False)]
    assert [(r.layer, r.version) for r in operators.preferred_layer(listing, event).collect()] == [("s1_surge", "composite")]
    assert [r.layer for r in operators.pending_chunk_rebuilds(listing, event).collect()] == ["meta"]
