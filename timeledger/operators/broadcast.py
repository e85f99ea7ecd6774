"""Broadcasting behind a size check.

A join side is broadcast only when its measured row count is under a bound;
above it the join stays a shuffle join (with adaptive skew splitting). The
side is persisted before it is counted, so checking costs no recomputation.
Used for sides that are aggregates of the data (offending references, a
batch's distinct keys) whose size is normally tiny but not bounded a priori.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Narrow rows (a key, an id, a position): about 100 MB at the bound.
DEFAULT_MAX_ROWS = 1_000_000


_PERSISTED: list[DataFrame] = []


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    _PERSISTED.append(kept)
    return F.broadcast(kept) if kept.count() <= max_rows else kept


def small_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """As ``checked_broadcast``, but None above the bound, for callers with another way then."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if kept.count() > max_rows:
        kept.unpersist()
        return None
    _PERSISTED.append(kept)
    return F.broadcast(kept)


def release_checked() -> None:
    """Unpersist every side persisted by the functions above so far.

    Call it once the jobs that used them have run (a finished ingest run), so
    a long-running stream does not accumulate cached data.
    """
    while _PERSISTED:
        _PERSISTED.pop().unpersist()
