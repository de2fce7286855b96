"""Rain and river report rows to typed, cleaned readings.

The stored report tables hold every CSV row as text together with its file
name and the file's header line.  A file's layout is therefore a function of
its header alone: roles are resolved once per distinct header and joined back
(broadcast after a size check), and rows of unusable files are skipped and
reported rather than failing the job.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinframe.functions import text
from basinframe.operators.sizing import checked_broadcast

# Column names a standard rain file must carry.
RAIN_REQUIRED = ("State", "District", "Date", "Avg_rainfall")

LEVEL = "river_level_m"
DISCHARGE = "river_discharge_m3s"


class Readings(NamedTuple):
    """Clean rows of the usable files plus a report of the skipped files."""

    rows: DataFrame
    skipped: DataFrame


def rain_layouts(reports: DataFrame) -> DataFrame:
    """One row per distinct rain header with its resolved column roles.

    ``standard`` is true when the trimmed names include every required name.
    ``date_column`` is ``Date`` if present, else the first name containing
    ``date`` or ``time``; ``rain_column`` is ``Avg_rainfall`` if present, else
    the first name containing ``rain`` (both case-insensitive).
    """
    names = text.header_names("header")
    headers = reports.select("header").distinct().withColumn("names", names)
    n = F.col("names")
    date_like = F.filter(n, lambda c: F.lower(c).contains("date") | F.lower(c).contains("time"))
    rain_like = F.filter(n, lambda c: F.lower(c).contains("rain"))
    standard = F.lit(True)
    for req in RAIN_REQUIRED:
        standard = standard & F.array_contains(n, req)
    return headers.select(
        "header",
        standard.alias("standard"),
        F.when(F.array_contains(n, "Date"), F.lit("Date"))
         .otherwise(F.get(date_like, 0)).alias("date_column"),
        F.when(F.array_contains(n, "Avg_rainfall"), F.lit("Avg_rainfall"))
         .otherwise(F.get(rain_like, 0)).alias("rain_column"),
    )


def _layout_usable(layout: str) -> Column:
    if layout == "standard":
        return F.col("standard")
    if layout == "any":
        return F.col("date_column").isNotNull() & F.col("rain_column").isNotNull()
    raise ValueError(f"unknown rain layout {layout!r}; use 'standard' or 'any'")


def rain_readings(reports: DataFrame, layout: str = "standard",
                  require_files: bool = True) -> Readings:
    """Valid rain readings ``(source_file, state, district, date, rainfall_mm)``.

    ``layout="standard"`` keeps files whose header names the four required
    columns; ``layout="any"`` keeps every file whose date and rain columns can
    be recognised by name.  Rows with an unknown state, or a null district,
    date or value, are dropped.  With ``require_files`` the call fails when no
    file qualifies.
    """
    layouts = checked_broadcast(rain_layouts(reports))
    usable = _layout_usable(layout)
    tagged = reports.join(layouts, "header", "inner")
    skipped = (tagged.filter(~F.coalesce(usable, F.lit(False)))
               .select("source_file", "header").distinct())
    kept = tagged.filter(usable)
    if require_files and kept.select("source_file").limit(1).count() == 0:
        raise ValueError("no rain report file has the required columns")
    rows = kept.select(
        "source_file",
        text.normalize_state("state").alias("state"),
        text.clean_district("district").alias("district"),
        text.iso_date("obs_date").alias("date"),
        text.plain_decimal("rainfall").alias("rainfall_mm"),
    ).dropna(subset=["state", "district", "date", "rainfall_mm"])
    return Readings(rows, skipped)


def measure_type(header: Column | str) -> Column:
    """Measure of a river file from its measure column header, or null if unusable."""
    h = F.lower(header if isinstance(header, Column) else F.col(header))
    return (F.when(h.contains("river water level"), F.lit(LEVEL))
             .when(h.contains("discharge"), F.lit(DISCHARGE)))


def river_readings(gauge: DataFrame, file_suffix: str = "_Riverlevel.csv") -> Readings:
    """Valid river readings with their measure type.

    Columns: ``source_file, state, district, station, acquired_at (timestamp),
    date, river_measure_type, value, received_at``.  Files whose name does not
    end with ``file_suffix`` or whose measure header is unusable are skipped;
    rows with an unknown state, a null district, an unparseable time or value
    are dropped.  An empty result is not an error.
    """
    typed = (gauge.filter(F.col("source_file").endswith(file_suffix))
             .withColumn("river_measure_type", measure_type("measure_header")))
    skipped = (typed.filter(F.col("river_measure_type").isNull())
               .select("source_file", "measure_header").distinct())
    acquired = text.gauge_time("acquired_at").cast("timestamp_ntz")
    rows = typed.filter(F.col("river_measure_type").isNotNull()).select(
        "source_file",
        text.normalize_state("state").alias("state"),
        text.clean_district("district").alias("district"),
        "station",
        acquired.alias("acquired_at"),
        F.to_date(acquired).alias("date"),
        "river_measure_type",
        text.plain_decimal("reading").alias("value"),
        "received_at",
    ).dropna(subset=["state", "district", "acquired_at", "value"])
    return Readings(rows, skipped)
