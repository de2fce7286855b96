"""Listings of the patch and layer store, as taken by repeated listing runs.

A listing row is ``(listing_id, path, bytes, modified_at, shape)``.  Rows that
share a listing run and a path are copies of one file entry, so they are
collapsed first.  The newest run is chosen with a scalar subquery, which Spark
evaluates once and inlines as a literal filter; no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The water mask and the metadata table of a patch chunk.
MASK = "mask"
META = "meta"


def chunk_layers(event: str) -> tuple[str, ...]:
    """Layers of a patch chunk, in storage order; ``event`` is the store's word for the stage between pre and post."""
    return (*[f"{sensor}_{stage}" for sensor in ("s1", "s2") for stage in ("pre", event, "post")], "dem")


def event_word(listing: DataFrame) -> str:
    """The word besides pre and post that follows ``s1_`` in the listed file names; "event" if none does."""
    word = F.regexp_extract(file_name("path"), "s1_([a-z]+)", 1)
    found = listing.select(word.alias("word")).where(~F.col("word").isin("", "pre", "post", "chunk")).agg(F.min("word")).first()[0]
    return found or "event"


def distinct_entries(listing: DataFrame) -> DataFrame:
    return listing.dropDuplicates(["listing_id", "path"])


def newest_listing(listing: DataFrame) -> DataFrame:
    """Entries of the listing run with the highest ``listing_id``."""
    entries = distinct_entries(listing)
    newest = listing.select(F.max("listing_id")).scalar()
    return entries.filter(F.col("listing_id") == newest)


def two_newest_listings(listing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of the newest and of the second-newest listing run."""
    entries = distinct_entries(listing)
    newest = listing.select(F.max("listing_id")).scalar()
    previous = listing.filter(F.col("listing_id") < newest).select(F.max("listing_id")).scalar()
    return (entries.filter(F.col("listing_id") == newest),
            entries.filter(F.col("listing_id") == previous))


def file_name(path: Column | str = "path") -> Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"[^/]*$", 0)


def folder_of(path: Column | str = "path") -> Column:
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"^(.*)/[^/]*$", 1)


def segment(path: str, i: int) -> Column:
    """Zero-based ``i``-th segment of a ``/``-separated path, null when absent."""
    return F.get(F.split(F.col(path), "/"), i)


def shape_is_4d(shape: Column | str = "shape") -> Column:
    """True when a stored array shape is exactly four numbers."""
    s = F.col(shape) if isinstance(shape, str) else shape
    return (F.size(s) == 4) & ~F.exists(s, lambda d: d.isNull())
