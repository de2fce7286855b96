"""Soil-moisture job: stored responses flattened and merged into a state-day cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinframe.operators.soil import cache_view, read_soil_cache, upsert_soil_cache
from basinframe.sources.folders import new_folder
from basinframe.sources.soil import soil_rows
from basinframe.sources.tables import read_table


def soil_cache_upsert(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """State-day soil moisture of the cache in ``root`` after all stored responses were merged into it.

    The newest response wins.  Responses without daily times are listed in
    ``root/skipped``.  Without ``root`` the cache starts empty in a new folder.
    """
    root = root or new_folder(spark, "soil")
    found = soil_rows(read_table(spark, tables, "soil_responses"))
    upsert_soil_cache(spark, found.rows, f"{root}/cache")
    found.skipped.write.mode("overwrite").parquet(f"{root}/skipped")
    return cache_view(read_soil_cache(spark, f"{root}/cache"))


SOIL_CACHE_UPSERT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (response_id) response_id, state, requested_at,
    from_json(payload, '{"daily": {"time": ["VARCHAR"], "soil_moisture_0_to_7cm_mean": ["DOUBLE"],
                                   "soil_moisture_7_to_28cm_mean": ["DOUBLE"]}}').daily AS d
  FROM soil_responses
),
rows AS (
  SELECT response_id, state, requested_at, i,
         CAST(try_strptime(d.time[i], '%Y-%m-%d') AS DATE) AS date,
         d.soil_moisture_0_to_7cm_mean[i] AS soil_moisture_0_7cm,
         d.soil_moisture_7_to_28cm_mean[i] AS soil_moisture_7_28cm
  FROM (SELECT *, generate_subscripts(d.time, 1) AS i FROM r WHERE d.time IS NOT NULL)
)
SELECT state, date, w.a AS soil_moisture_0_7cm, w.b AS soil_moisture_7_28cm,
       'open_meteo_archive' AS soil_source
FROM (
  SELECT state, date,
         arg_max({'a': soil_moisture_0_7cm, 'b': soil_moisture_7_28cm}, (requested_at, response_id)) AS w
  FROM rows WHERE date IS NOT NULL
  GROUP BY state, date
)
"""
