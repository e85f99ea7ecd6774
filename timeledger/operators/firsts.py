"""Insert-only loading: keep the first occurrence of each business key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.operators.broadcast import small_broadcast

# Hashes are single numbers: about 200 MB at the bound.
MAX_REPEATED = 5_000_000
# As many keys are counted in memory by one task.
KEYS_PER_TASK = 4_000_000


def first_occurrences(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row that comes first by ``order``.

    Written as ``min`` of a struct that leads with the ordering columns, so it
    aggregates partially on the map side: a key re-sent in every batch costs
    one row per map task in the shuffle.
    """
    payload = [c for c in rows.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload])
    first = rows.groupBy(*key).agg(F.min(packed).alias("_first"))
    return first.select(*key, *[F.col(f"_first._p_{c}").alias(c) for c in payload])


def choose_among_repeats(rows: DataFrame, key: Sequence[str], choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``choose(rows)``, for a choice among rows of equal ``key`` that keeps single rows.

    Of most rows only the key is shuffled, to count it. Rows whose key occurs once stay
    where they are, so they keep the order they were read in; only the others are
    compared. If many keys repeat, all rows are. The keys are counted at once, in tasks
    whose number grows with the rows, so that each task's keys fit in memory. Of a key
    that is a single number, only those close to a repeated one are counted.
    """
    hashed = F.xxhash64(*key)
    keys = rows.select(*key)
    if len(key) == 1 and isinstance(keys.schema[0].dataType, T.LongType):
        keys = near_repeated_numbers(keys, key[0])
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), keys.count() // KEYS_PER_TASK)
    counts = keys.repartition(tasks, *key).groupBy(*key).agg(F.count("*").alias("_rows"))
    repeated = small_broadcast(counts.where("_rows > 1").select(hashed.alias("_hash")), MAX_REPEATED)
    if repeated is None:
        return choose(rows)
    marked = rows.withColumn("_hash", hashed)
    part = lambda how: marked.join(repeated, "_hash", how).select(*rows.columns)
    return part("left_anti").unionByName(choose(part("left_semi")))


def near_repeated_numbers(rows: DataFrame, number: str) -> DataFrame:
    """The rows whose ``number`` lies in the same 64 numbers as a repeated one, or all rows if those are too many.

    Each 64 numbers are combined to a count and a bit for each number that occurs before
    anything is shuffled. Rows numbered in sequence thus shuffle as one row for 64 of them.
    """
    place = F.coalesce(F.shiftright(number, 6), F.lit(-1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(number).bitwiseAND(F.lit(63)).cast("int"))
    spans = rows.groupBy(place.alias("_span")).agg(F.count("*").alias("_rows"), F.bit_or(bit).alias("_seen"))
    repeated = small_broadcast(spans.where("_rows > coalesce(bit_count(_seen), 0)").select("_span"), MAX_REPEATED)
    return rows if repeated is None else rows.withColumn("_span", place).join(repeated, "_span", "left_semi").select(*rows.columns)


def first_of_nearly_unique(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """As ``first_occurrences``, for keys that few rows share."""
    return choose_among_repeats(rows, key, lambda some: _numbered(some, key, order).where("_number = 1").drop("_number"))


def later_occurrences(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """All rows but those that ``first_occurrences`` keeps."""
    return _numbered(rows, key, order).where("_number > 1").drop("_number")


def _numbered(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    return rows.withColumn("_number", F.row_number().over(Window.partitionBy(*key).orderBy(*order)))


def not_yet_loaded(new_rows: DataFrame, loaded: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``new_rows`` whose ``key`` is absent from ``loaded``."""
    return new_rows.join(loaded.select(*key), list(key), "left_anti")
