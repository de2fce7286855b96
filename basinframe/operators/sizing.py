"""Size checks that decide whether a side of a join may be broadcast.

A broadcast is only safe when the side's size is known.  These helpers
materialise a small side once (``checkpoint`` to the cluster's checkpoint
folder, so a lost executor does not lose it), count it, and broadcast it only
below a row limit; above the limit the ordinary shuffle join is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Catalogue-like tables (headers, scenes, listings) stay far below this.
DEFAULT_BROADCAST_ROWS = 200_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small, reused result by a reliable checkpoint."""
    return df.checkpoint(eager=True)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      already_materialized: bool = False) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else return it as is."""
    small = df if already_materialized else materialize(df)
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def restrict_to(big: DataFrame, keys: DataFrame, on: list[str],
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Semi-join ``big`` to ``keys``, broadcasting the keys when they are few."""
    return big.join(checked_broadcast(keys.select(*on).distinct(), max_rows), on, "left_semi")


def attach(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
           max_rows: int = DEFAULT_BROADCAST_ROWS, already_materialized: bool = False) -> DataFrame:
    """Join per-key attributes held in a small table onto a large one."""
    return big.join(checked_broadcast(small, max_rows, already_materialized), on, how)
