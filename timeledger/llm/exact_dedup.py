"""Exact de-duplication in two passes over text digests with a Bloom filter.

The first pass fills a filter whose slots know whether they were hit once or more
often. A digest that occurs twice hits its own slots twice, so a digest with a slot
hit only once is certainly unique. The second pass sends only the other rows
through a shuffle, where exact grouping by digest decides; unique rows pass
straight through.

The filter has eight slots per row up to ``max_slots``, which bounds the broadcast
(one bit a slot) whatever the size of the corpus. Beyond that more unique rows
take the shuffle as well; the result is the same.

Groups that hold more than one in ``MOST_LARGE_GROUPS`` of all rows are brought to
their rows by broadcast, so that no task has to take all copies of one text. There
are never more than ``MOST_LARGE_GROUPS`` of them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed

SLOTS_PER_ROW = 8
PART_SLOTS = 131_072
MOST_LARGE_GROUPS = 10_000


def normalized_text(text: Column) -> Column:
    """Runs of white space (space and the control characters 9 to 13) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, in hex."""
    return F.sha2(normalized_text(text).cast("binary"), 256)


def slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    """Two slots of each 64-bit hash; ``n_slots`` is a power of two up to 2**32."""
    mask = np.uint64(n_slots - 1)
    return np.stack((hashes & mask, (hashes >> np.uint64(32)) & mask)).astype(np.int64)


def repeated_slots(hashes: DataFrame, n_slots: int) -> bytes:
    """One bit for each slot that the ``hash`` column hits more than once.

    Hits are counted by slot, so the work spreads over all tasks, and those of a
    frequent hash are added up before the shuffle.
    """
    size = min(n_slots, PART_SLOTS)

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        hit = np.zeros(size, bool)
        hit[part["slot"].to_numpy() % size] = True
        return pd.DataFrame({"part": part["slot"].iloc[:1] // size, "bits": [np.packbits(hit).tobytes()]})

    both = F.array(*(F.col(c).bitwiseAND(F.lit(n_slots - 1).cast("long")) for c in ("hash", "upper")))
    hits = hashes.select("hash", F.shiftrightunsigned("hash", 32).alias("upper")).select(F.explode(both).alias("slot"))
    repeated = hits.groupBy("slot").count().where("count > 1")
    packed = repeated.select("slot").groupBy(F.floor(F.col("slot") / size)).applyInPandas(pack, "part long, bits binary")
    bits = bytearray(n_slots // 8)
    for row in packed.collect():
        bits[row["part"] * size // 8 : (row["part"] + 1) * size // 8] = row["bits"]
    return bytes(bits)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_slots: int = 1 << 27) -> DataFrame:
    """Find documents whose whole texts are equal but for the amount of white space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest ``doc_id``
    with that text, whose row stays), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text. Null texts count as empty. Of rows that repeat a ``doc_id``
    with the same text all are kept, as they are one document. Other columns are
    ignored; an empty table gives no rows.
    """
    digests = checkpointed(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")))
    hashed = digests.withColumn("hash", F.xxhash64("text_sha256"))
    n_rows = digests.count()
    n_slots = min(max_slots, 1 << max(10, math.ceil(math.log2(SLOTS_PER_ROW * n_rows + 1))))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_slots(hashed.select("hash"), n_slots) if n_rows else b"")

    @F.pandas_udf("boolean")
    def maybe_repeated(hashes: pd.Series) -> pd.Series:
        at = slots(hashes.to_numpy().view(np.uint64), n_slots)
        bits = np.frombuffer(shared.value, np.uint8)
        return pd.Series(((bits[at >> 3] >> (7 - (at & 7))) & 1).all(axis=0))

    tested = hashed.withColumn("maybe", maybe_repeated("hash"))
    unique = tested.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    candidates = tested.where("maybe").select("doc_id", "text_sha256")
    groups = checkpointed(candidates.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    large = F.broadcast(groups.where(F.col("group_size") * MOST_LARGE_GROUPS > n_rows))
    in_large = candidates.join(large, "text_sha256")
    in_small = candidates.join(large, "text_sha256", "left_anti").join(groups, "text_sha256")
    repeated = in_large.union(in_small).select("doc_id", "keep_id", "group_size", "text_sha256")
    return unique.union(repeated).select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
