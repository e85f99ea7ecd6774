"""Packing documents into training sequences by best-fit decreasing.

Documents of the same length are interchangeable, so the packing is planned once
for the whole corpus from the number of pieces of each length: at most
``capacity`` numbers, however many documents there are. Lengths are taken from the
longest down. A segment tree over the remaining capacities finds the tightest open
sequences for a length in logarithmic time, and runs of sequences with the same
content are kept as one entry. The plan says which ranks among the pieces of a
length go where; a join puts every document in its place.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed
from timeledger.llm.word_bpe import broadcast_vocabulary, worker_encoder
from timeledger.llm.words import utf8_values

ROWS_PER_RANKING = 200_000


class OpenCapacities:
    """Segment tree over 0..capacity that finds the smallest capacity in use from a given one up."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, remaining: int, used: bool) -> None:
        node = self.leaves + remaining
        self.used[node] = used
        while node > 1:
            node //= 2
            self.used[node] = self.used[2 * node] or self.used[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        node = self.leaves + length
        if self.used[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.used[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.used[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


@dataclass(frozen=True)
class Placement:
    """Pieces ``first_rank`` to ``end_rank`` of a length go to sequences from ``first_sequence`` on, ``per_sequence`` to each, from ``offset`` on."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan(pieces_by_length: dict[int, int], capacity: int) -> Iterator[Placement]:
    """Best-fit decreasing for the given number of pieces of each length.

    A length leaves at most two new runs of equal sequences behind, so there are no
    more than ``2 * capacity`` runs at any time.
    """
    tree = OpenCapacities(capacity)
    runs: dict[int, list[tuple[int, int]]] = {}  # remaining capacity: (first sequence, number of sequences)
    sequences = 0

    def put_back(remaining: int, first: int, n: int) -> None:
        if n and remaining:
            runs.setdefault(remaining, []).append((first, n))
            tree.mark(remaining, True)

    for length in sorted(pieces_by_length, reverse=True):
        rank, count = 0, pieces_by_length[length]
        while rank < count:
            remaining = tree.tightest(length)
            if remaining is None:
                remaining = capacity
                first, n = sequences, math.ceil((count - rank) / (capacity // length))
                sequences += n
            else:
                first, n = runs[remaining].pop()
                if not runs[remaining]:
                    tree.mark(remaining, False)
            each = remaining // length  # a sequence that took a piece is the tightest until it is full
            full = min(n, (count - rank) // each)
            if full:
                yield Placement(length, rank, rank + full * each, first, each, capacity - remaining)
                put_back(remaining - each * length, first, full)
                rank += full * each
            if full < n and rank < count:
                yield Placement(length, rank, count, first + full, count - rank, capacity - remaining)
                put_back(remaining - (count - rank) * length, first + full, 1)
                rank, full = count, full + 1
            put_back(remaining, first + full, n - full)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text and an end token, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    """
    vocabulary = broadcast_vocabulary(docs, vocabulary_path)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"

    def run(batches):
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(utf8_values(batch.column(1)))):
                ids = np.append(ids, end_id).astype("<u4")
                rows += [(doc_id, i, start, len(part := ids[start : start + capacity]), zlib.crc32(part.tobytes())) for i, start in enumerate(range(0, len(ids), capacity))]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, schema)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Sequences are filled without gaps from offset 0. Pieces of one length are ranked
    in shares of bounded size, so a length that a third of all pieces have is no
    bottleneck.
    """
    n = pieces.count()
    shares = max(1, math.ceil(n / ROWS_PER_RANKING))
    shared = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    counts = checkpointed(shared.groupBy("length", "share").agg(F.count("*").alias("n")))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `capacity` rows
    spark = pieces.sparkSession
    rows = [(p.length, p.first_rank, p.end_rank, p.first_sequence, p.per_sequence, p.offset) for p in plan(totals, capacity)]
    places = spark.createDataFrame(rows, "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    in_share = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    ranked = shared.withColumn("in_share", in_share).join(bases, ["length", "share"]).withColumn("rank", F.col("base") + F.col("in_share"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first_rank and rank < end_rank")  # bounded by the capacity
    nth = F.col("rank") - F.col("first_rank")
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("first_offset") + F.col("length") * (nth % F.col("per_sequence"))).alias("offset"),
    )


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise every whole text and pack all of them into as few sequences as best-fit decreasing needs.

    Only documents longer than ``capacity`` are cut. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. A null or empty text is just the end token. Repeated rows are packed
    as often as they occur; other columns are ignored; an empty table gives no rows.
    """
    return pack(checkpointed(token_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col)), capacity)
