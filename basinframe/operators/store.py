"""Checks on the patch-chunk store and its layer versions.

All operators work on listing rows only (sizes, times and array shapes), so
they never open a chunk.  ``event`` is the word that layer names have for the stage between pre and post.  Per-chunk checks are one hash aggregate keyed by
``(folder, chunk_id)`` with one conditional aggregate per layer; the expected
layers are then unpivoted with ``stack``, so no expected-versus-found join and
no cross product is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinframe.sources.store import MASK, META, chunk_layers, file_name, folder_of, segment, shape_is_4d

# '<layer>_chunk<N>.npy' or 'X_<layer>_chunk<N>.npy'; masks 'mask_chunk<N>.npy'
# or 'y_mask_chunk<N>.npy'; metadata 'meta_chunk<N>.csv'.
MASK_FILE = r"^(?:y_)?mask_chunk([0-9]+)\.npy$"
META_FILE = r"^meta_chunk([0-9]+)\.csv$"
STORE_FILE = r"^store/[^/]+/[^/]+/[^/]+/[^/]+$"


def catalog(newest: DataFrame) -> DataFrame:
    """Every file with its name, state, year, area and size in megabytes."""
    return newest.select(
        "path",
        file_name("path").alias("name"),
        segment("path", 1).alias("state"),
        segment("path", 2).try_cast("int").alias("year"),
        segment("path", 3).alias("area"),
        (F.col("bytes") / F.lit(1048576.0)).alias("size_mb"),
    )


def changed_sources(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Paths added, removed or modified (size or time) between two listings."""
    n = newer.select("path", F.col("bytes").alias("new_bytes"), F.col("modified_at").alias("new_time"))
    o = older.select("path", F.col("bytes").alias("old_bytes"), F.col("modified_at").alias("old_time"))
    j = n.join(o, "path", "full")
    change = (F.when(F.col("old_time").isNull(), F.lit("added"))
               .when(F.col("new_time").isNull(), F.lit("removed"))
               .otherwise(F.lit("modified")))
    differs = (F.col("old_time").isNull() | F.col("new_time").isNull()
               | (F.col("old_bytes") != F.col("new_bytes"))
               | (F.col("old_time") != F.col("new_time")))
    return j.filter(differs).select("path", change.alias("change"), "old_bytes", "new_bytes")


def chunk_files(newest: DataFrame, event: str) -> DataFrame:
    """Store files recognised as chunk layers, masks or metadata.

    Columns: ``folder, name, layer, chunk_id, bytes, shape``; files that are
    none of these have null ``layer``.
    """
    files = newest.filter(F.col("path").rlike(STORE_FILE)).select(
        folder_of("path").alias("folder"), file_name("path").alias("name"), "bytes", "shape")
    name = F.col("name")
    layer_file = rf"^(?:X_)?({'|'.join(chunk_layers(event))})_chunk([0-9]+)\.npy$"
    layer = (F.when(name.rlike(layer_file), F.regexp_extract(name, layer_file, 1))
              .when(name.rlike(MASK_FILE), F.lit(MASK))
              .when(name.rlike(META_FILE), F.lit(META)))
    chunk = F.regexp_extract(name, r"_chunk([0-9]+)\.(?:npy|csv)$", 1)
    return files.select("folder", "name", layer.alias("layer"),
                        F.when(layer.isNotNull(), chunk.try_cast("int")).alias("chunk_id"),
                        "bytes", "shape")


def validate_chunks(newest: DataFrame, event: str) -> DataFrame:
    """Status of every chunk found from its mask file, plus folders without masks.

    The first failing check names the status: ``missing_layer`` (a layer file
    is absent), ``bad_file`` (a file is empty, unreadable, not 4-D or has a
    zero dimension), ``count_mismatch`` (layers disagree on the patch count);
    otherwise ``valid`` with the patch count.
    """
    files = chunk_files(newest, event)
    parts = files.filter(F.col("layer").isNotNull() & (F.col("layer") != META))
    good = F.coalesce((F.col("bytes") > 0) & shape_is_4d("shape")
                      & ~F.exists("shape", lambda d: d == 0), F.lit(False))
    first_dim = F.get(F.col("shape"), 0)
    per_chunk = parts.groupBy("folder", "chunk_id").agg(
        F.max(F.col("layer") == MASK).alias("has_mask"),
        F.count_distinct(F.when(F.col("layer") != MASK, F.col("layer"))).alias("layers"),
        F.min(good).alias("all_good"),
        F.count_distinct(first_dim).alias("counts"),
        F.min(first_dim).alias("first_count"),
    ).filter("has_mask")
    status = (F.when(F.col("layers") < len(chunk_layers(event)), F.lit("missing_layer"))
               .when(~F.col("all_good"), F.lit("bad_file"))
               .when(F.col("counts") > 1, F.lit("count_mismatch"))
               .otherwise(F.lit("valid")))
    chunks = per_chunk.select(
        "folder", "chunk_id", status.alias("status"),
        F.when(status == "valid", F.col("first_count").cast("bigint")).alias("patches"))
    no_masks = (files.groupBy("folder")
                .agg(F.max(F.coalesce(F.col("layer") == MASK, F.lit(False))).alias("has_mask"))
                .filter(~F.col("has_mask"))
                .select("folder", F.lit(None).cast("int").alias("chunk_id"),
                        F.lit("no_masks").alias("status"), F.lit(None).cast("bigint").alias("patches")))
    return chunks.unionByName(no_masks)


# complete_chunks: a file's layer comes from its name, with legacy 'X_' or 'y_'
# prefixes, and its chunk id is the last run of digits in the stem (0 if none).
def complete_chunks(newest: DataFrame, event: str) -> DataFrame:
    """Chunk ids present in every required layer, with optical and metadata flags."""
    any_layer = rf"^(?:X_|y_)?({'|'.join(chunk_layers(event))}|{MASK})_.*\.npy$"
    required, optical = ("s1_pre", f"s1_{event}", "dem", MASK), ("s2_pre", f"s2_{event}", "s2_post")
    files = newest.filter(F.col("path").startswith("store/")).select(
        folder_of("path").alias("folder"), file_name("path").alias("name"))
    name = F.col("name")
    stem = F.regexp_replace(name, r"\.[^.]*$", "")
    digits = F.regexp_extract(stem, r"([0-9]+)[^0-9]*$", 1)
    chunk = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    layer = (F.when(name.rlike(any_layer), F.regexp_extract(name, any_layer, 1))
              .when(name.rlike(META_FILE), F.lit(META)))
    tagged = files.select("folder", layer.alias("layer"), chunk.alias("chunk_id")) \
        .filter(F.col("layer").isNotNull())
    has = {lay: F.max(F.col("layer") == lay).alias(lay) for lay in required + optical + (META,)}
    per_chunk = tagged.groupBy("folder", "chunk_id").agg(*has.values())
    complete = F.lit(True)
    for lay in required:
        complete = complete & F.col(lay)
    has_s2 = F.col(optical[0]) & F.col(optical[1]) & F.col(optical[2])
    return per_chunk.filter(complete).select(
        "folder", "chunk_id", has_s2.alias("has_s2"), F.col(META).alias("has_meta"))


# Reasons a wanted chunk file must be rebuilt, from least to most severe; a
# valid file has severity 0.
REBUILD_REASONS = ("bad_shape", "unreadable", "empty", "missing")


def pending_chunk_rebuilds(newest: DataFrame, event: str,
                           force: list[tuple[str, int]] | None = None) -> DataFrame:
    """Wanted chunk files that are missing or invalid and must be rebuilt.

    A ``(folder, chunk)`` is wanted when any of its files exists; all eight
    layers and the metadata table are then expected.  When several files
    stand for one layer the best one counts.  ``force`` lists ``(state,
    year)`` keys whose valid files are reported too, with reason ``forced``.
    """
    files = chunk_files(newest, event).filter(F.col("layer").isNotNull())
    is_npy = F.col("name").endswith(".npy")
    severity = (F.when(F.col("bytes") == 0, F.lit(3))
                 .when(F.col("shape").isNull(), F.lit(2))
                 .when(is_npy & ~shape_is_4d("shape"), F.lit(1))
                 .otherwise(F.lit(0)))
    wanted = chunk_layers(event) + (MASK, META)
    per_chunk = files.groupBy("folder", "chunk_id").agg(
        *[F.min(F.when(F.col("layer") == lay, severity)).alias(lay) for lay in wanted])
    stacked = per_chunk.select(
        "folder", "chunk_id",
        F.inline(F.array(*[F.struct(F.lit(lay).alias("layer"), F.col(lay).alias("severity"))
                           for lay in wanted])))
    reasons = F.array(F.lit("valid"), *[F.lit(r) for r in REBUILD_REASONS])
    reason = F.get(reasons, F.coalesce(F.col("severity"), F.lit(4)))
    out = stacked.withColumn("reason", reason)
    if force:
        forced = F.lit(False)
        for state, year in force:
            forced = forced | F.col("folder").startswith(f"store/{state}/{int(year)}/")
        out = out.withColumn("reason", F.when((F.col("reason") == "valid") & forced,
                                              F.lit("forced")).otherwise(F.col("reason")))
    return out.filter(F.col("reason") != "valid").select("folder", "chunk_id", "layer", "reason")


# preferred_layer: 'layers/<State>/<year>/<area>/<layer>[_<version>].npy'.
# Preferred versions first; any other version follows, then the unversioned file.
VERSION_PRIORITY = ("best_coverage", "composite")


def preferred_layer(newest: DataFrame, event: str) -> DataFrame:
    """The preferred readable version of each stored layer."""
    version_file = rf"^layers/([^/]+)/([^/]+)/([^/]+)/(s1_{event}|s2_{event}|s2_pre)(?:_([^/]*))?\.npy$"
    p = F.col("path")
    parsed = newest.filter(p.rlike(version_file) & (F.col("bytes") > 0)
                           & F.col("shape").isNotNull()).select(
        F.regexp_extract(p, version_file, 1).alias("state"),
        F.regexp_extract(p, version_file, 2).try_cast("int").alias("year"),
        F.regexp_extract(p, version_file, 3).alias("area"),
        F.regexp_extract(p, version_file, 4).alias("layer"),
        "path",
        F.regexp_extract(p, version_file, 5).alias("version"),
        file_name(p).alias("name"),
    )
    v = F.col("version")
    priority = (F.when(v == VERSION_PRIORITY[0], 0).when(v == VERSION_PRIORITY[1], 1)
                 .when(v != "", 2).otherwise(3))
    best = F.min_by(F.struct("path", "version"), F.struct(priority, F.col("name")))
    return (parsed.groupBy("state", "year", "area", "layer").agg(best.alias("best"))
            .select("state", "year", "area", "layer", "best.path", "best.version"))
