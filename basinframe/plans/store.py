"""Store jobs: catalogue, change detection, chunk validation and rebuild lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators import store
from basinframe.sources.store import event_word, newest_listing, two_newest_listings
from basinframe.sources.tables import read_table


def _newest(spark: SparkSession, tables: str) -> DataFrame:
    return newest_listing(read_table(spark, tables, "file_listing"))


def _newest_and_event(spark: SparkSession, tables: str) -> tuple[DataFrame, str]:
    listing = read_table(spark, tables, "file_listing")
    return newest_listing(listing), event_word(listing)


def file_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Every file of the newest listing with name, state, year, area and size in MB."""
    return store.catalog(_newest(spark, tables))


def changed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Files added, removed or modified between the two newest listings."""
    newer, older = two_newest_listings(read_table(spark, tables, "file_listing"))
    return store.changed_sources(newer, older)


def validate_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Valid and rejected patch chunks of the newest listing, with the reason."""
    return store.validate_chunks(*_newest_and_event(spark, tables))


def complete_chunks(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk ids present in every required layer, with optical and metadata flags."""
    return store.complete_chunks(*_newest_and_event(spark, tables))


def pending_chunk_rebuilds(spark: SparkSession, tables: str) -> DataFrame:
    """Chunk files that are missing or invalid in the newest listing."""
    return store.pending_chunk_rebuilds(*_newest_and_event(spark, tables))


def preferred_layer(spark: SparkSession, tables: str) -> DataFrame:
    """The preferred readable version of each stored layer."""
    return store.preferred_layer(*_newest_and_event(spark, tables))


_ENTRIES = "SELECT DISTINCT ON (listing_id, path) * FROM file_listing"
_NEWEST = f"""
fl AS ({_ENTRIES}),
newest AS (SELECT * FROM fl WHERE listing_id = (SELECT max(listing_id) FROM fl))
"""

FILE_CATALOG_SQL = f"""
WITH {_NEWEST}
SELECT path, string_split(path, '/')[-1] AS name, string_split(path, '/')[2] AS state,
       TRY_CAST(string_split(path, '/')[3] AS INTEGER) AS year,
       string_split(path, '/')[4] AS area, bytes / 1048576.0 AS size_mb
FROM newest
"""

CHANGED_SOURCES_SQL = f"""
WITH fl AS ({_ENTRIES}),
ids AS (SELECT max(listing_id) AS new_id FROM fl),
prev AS (SELECT max(listing_id) AS old_id FROM fl WHERE listing_id < (SELECT new_id FROM ids)),
n AS (SELECT path, bytes, modified_at FROM fl WHERE listing_id = (SELECT new_id FROM ids)),
o AS (SELECT path, bytes, modified_at FROM fl WHERE listing_id = (SELECT old_id FROM prev))
SELECT coalesce(n.path, o.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed'
            ELSE 'modified' END AS change,
       o.bytes AS old_bytes, n.bytes AS new_bytes
FROM n FULL OUTER JOIN o ON n.path = o.path
WHERE o.path IS NULL OR n.path IS NULL OR n.bytes <> o.bytes OR n.modified_at <> o.modified_at
"""

_CHUNK_FILES = r"""
files AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(path, '[^/]*$', 0) AS name, bytes, shape
  FROM newest WHERE regexp_full_match(path, 'store/[^/]+/[^/]+/[^/]+/[^/]+')
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(name, '(X_)?(s1_pre|s1_flood|s1_post|s2_pre|s2_flood|s2_post|dem)_chunk[0-9]+\.npy')
           THEN regexp_extract(name, '^(X_)?(s1_pre|s1_flood|s1_post|s2_pre|s2_flood|s2_post|dem)_chunk', 2)
         WHEN regexp_full_match(name, '(y_)?mask_chunk[0-9]+\.npy') THEN 'mask'
         WHEN regexp_full_match(name, 'meta_chunk[0-9]+\.csv') THEN 'meta' END AS layer,
    TRY_CAST(regexp_extract(name, '_chunk([0-9]+)\.(npy|csv)$', 1) AS INTEGER) AS chunk_id
  FROM files
)
"""

VALIDATE_CHUNKS_SQL = f"""
WITH {_NEWEST}, {_CHUNK_FILES},
parts AS (SELECT * FROM parsed WHERE layer IS NOT NULL AND layer <> 'meta'),
good AS (
  SELECT *, coalesce(bytes > 0 AND len(shape) = 4
                     AND len(list_filter(shape, lambda d: d IS NULL OR d = 0)) = 0, false) AS ok
  FROM parts
),
chunks AS (
  SELECT folder, chunk_id,
         count(DISTINCT CASE WHEN layer <> 'mask' THEN layer END) AS layers,
         bool_and(ok) AS all_ok, count(DISTINCT shape[1]) AS counts, min(shape[1]) AS first_count
  FROM good GROUP BY folder, chunk_id HAVING bool_or(layer = 'mask')
)
SELECT folder, chunk_id,
       CASE WHEN layers < 7 THEN 'missing_layer' WHEN NOT all_ok THEN 'bad_file'
            WHEN counts > 1 THEN 'count_mismatch' ELSE 'valid' END AS status,
       CASE WHEN layers = 7 AND all_ok AND counts = 1 THEN CAST(first_count AS BIGINT) END AS patches
FROM chunks
UNION ALL
SELECT folder, CAST(NULL AS INTEGER), 'no_masks', CAST(NULL AS BIGINT)
FROM parsed GROUP BY folder HAVING NOT bool_or(coalesce(layer = 'mask', false))
"""

COMPLETE_CHUNKS_SQL = rf"""
WITH {_NEWEST},
files AS (
  SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$', 0) AS name
  FROM newest WHERE starts_with(path, 'store/')
),
tagged AS (
  SELECT folder,
    CASE WHEN regexp_full_match(name, '(X_|y_)?(s1_pre|s1_flood|s1_post|s2_pre|s2_flood|s2_post|dem|mask)_.*\.npy')
           THEN regexp_extract(name, '^(X_|y_)?(s1_pre|s1_flood|s1_post|s2_pre|s2_flood|s2_post|dem|mask)_', 2)
         WHEN regexp_full_match(name, 'meta_chunk[0-9]+\.csv') THEN 'meta' END AS layer,
    coalesce(TRY_CAST(NULLIF(regexp_extract(regexp_replace(name, '\.[^.]*$', ''), '([0-9]+)[^0-9]*$', 1), '') AS INTEGER), 0) AS chunk_id
  FROM files
)
SELECT folder, chunk_id,
       bool_or(layer = 's2_pre') AND bool_or(layer = 's2_flood') AND bool_or(layer = 's2_post') AS has_s2,
       bool_or(layer = 'meta') AS has_meta
FROM tagged WHERE layer IS NOT NULL
GROUP BY folder, chunk_id
HAVING bool_or(layer = 's1_pre') AND bool_or(layer = 's1_flood') AND bool_or(layer = 'dem')
   AND bool_or(layer = 'mask')
"""

PENDING_CHUNK_REBUILDS_SQL = f"""
WITH {_NEWEST}, {_CHUNK_FILES},
known AS (SELECT * FROM parsed WHERE layer IS NOT NULL),
wanted AS (
  SELECT DISTINCT folder, chunk_id, unnest(['s1_pre', 's1_flood', 's1_post', 's2_pre', 's2_flood',
                                            's2_post', 'dem', 'mask', 'meta']) AS layer
  FROM known
),
best AS (
  SELECT folder, chunk_id, layer,
         min(CASE WHEN bytes = 0 THEN 3 WHEN shape IS NULL THEN 2
                  WHEN suffix(name, '.npy') AND NOT (len(shape) = 4
                       AND len(list_filter(shape, lambda d: d IS NULL)) = 0) THEN 1
                  ELSE 0 END) AS severity
  FROM known GROUP BY folder, chunk_id, layer
)
SELECT w.folder, w.chunk_id, w.layer,
       CASE coalesce(b.severity, 4) WHEN 1 THEN 'bad_shape' WHEN 2 THEN 'unreadable'
            WHEN 3 THEN 'empty' WHEN 4 THEN 'missing' END AS reason
FROM wanted w LEFT JOIN best b USING (folder, chunk_id, layer)
WHERE coalesce(b.severity, 4) > 0
"""

PREFERRED_LAYER_SQL = r"""
WITH fl AS (SELECT DISTINCT ON (listing_id, path) * FROM file_listing),
newest AS (SELECT * FROM fl WHERE listing_id = (SELECT max(listing_id) FROM fl)),
parsed AS (
  SELECT regexp_extract(path, '^layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy$', 1) AS state,
         TRY_CAST(regexp_extract(path, '^layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy$', 2) AS INTEGER) AS year,
         regexp_extract(path, '^layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy$', 3) AS area,
         regexp_extract(path, '^layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy$', 4) AS layer,
         path,
         regexp_extract(path, '^layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy$', 6) AS version,
         regexp_extract(path, '[^/]*$', 0) AS name
  FROM newest
  WHERE regexp_full_match(path, 'layers/([^/]+)/([^/]+)/([^/]+)/(s1_flood|s2_flood|s2_pre)(_([^/]*))?\.npy')
    AND bytes > 0 AND shape IS NOT NULL
)
SELECT state, year, area, layer,
       arg_min(path, (CASE WHEN version = 'best_coverage' THEN 0 WHEN version = 'composite' THEN 1
                           WHEN version <> '' THEN 2 ELSE 3 END, name)) AS path,
       arg_min(version, (CASE WHEN version = 'best_coverage' THEN 0 WHEN version = 'composite' THEN 1
                              WHEN version <> '' THEN 2 ELSE 3 END, name)) AS version
FROM parsed GROUP BY state, year, area, layer
"""
