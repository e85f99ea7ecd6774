"""Compressing vectors into short codes, with one small codebook per part of the vector.

Every component becomes an integer, so results do not depend on how rows are
spread over tasks. A vector is cut into equal parts; a part is stored as the number
of the nearest entry in its position's codebook. Codebooks start from the vectors
with the smallest ids and move to the mean of their parts round by round.

The nearest entry is found by equal-average search: entries are sorted by the sum
of their components, and candidates are tried outward from the part's own sum. The
squared gap of two sums over the number of components never exceeds the squared
distance, so the search ends, exactly, once that bound is beyond the best distance.

A round reads the table once and returns sums and counts per entry, which are as
many numbers as the codebooks hold, however large the table is.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.vectors import components, is_finite_vector

#: Sums of a part's components stay below this, so that their squares fit 64 bits.
LARGEST_SUM = 1 << 30


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest row of ``codebook`` and the squared distance.

    Of equally near entries the first one counts.
    """
    order = np.argsort(codebook.sum(axis=1), kind="stable")
    sums = codebook.sum(axis=1)[order]
    own, width, last = parts.sum(axis=1), parts.shape[1], len(order) - 1
    right = np.searchsorted(sums, own)
    left = right - 1
    best = np.full(len(parts), np.iinfo(np.int64).max // max(width, 1))
    entry = np.full(len(parts), len(order))
    rows = np.arange(len(parts))
    while rows.size:
        below, above = left[rows], right[rows]
        gap_below = np.where(below >= 0, own[rows] - sums[np.maximum(below, 0)], 2 * LARGEST_SUM)
        gap_above = np.where(above <= last, sums[np.minimum(above, last)] - own[rows], 2 * LARGEST_SUM)
        gap, downward = np.minimum(gap_below, gap_above), gap_below <= gap_above
        going = (gap < 2 * LARGEST_SUM) & (gap * gap <= width * best[rows])
        rows, downward = rows[going], downward[going]
        tried = order[np.where(downward, left[rows], right[rows])]
        distance = np.square(parts[rows] - codebook[tried]).sum(axis=1)
        better = (distance < best[rows]) | (distance == best[rows]) & (tried < entry[rows])
        best[rows[better]], entry[rows[better]] = distance[better], tried[better]
        left[rows[downward]] -= 1
        right[rows[~downward]] += 1
    return entry, best


def _integer_parts(column: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Components as integers, with the axes part, vector and position in the part."""
    values = np.floor(components(column, parts * width) * scale)
    if values.size and np.abs(values).max() * width >= LARGEST_SUM:
        raise ValueError(f"components must lie within {LARGEST_SUM // width // scale} of zero")
    return values.astype(np.int64).reshape(-1, parts, width).transpose(1, 0, 2)


def usable(rows: DataFrame, width: int, vector_col: str = "embedding") -> DataFrame:
    """The rows whose vector has ``width`` components, all of them finite."""
    return rows.where(is_finite_vector(F.col(vector_col)) & (F.size(vector_col) == width))


def fit_codebooks(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, id_col: str = "vec_id", vector_col: str = "embedding") -> np.ndarray:
    """Codebooks with the axes part, entry and position in the part.

    The vector with the smallest id sets the number of components, which must divide
    into ``parts``; vectors of another length are left out, like null ones and those
    with null or non-finite components. With fewer vectors than ``entries`` the
    codebooks are smaller; without any they have no entry.
    """
    found = rows.where(is_finite_vector(F.col(vector_col)) & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = found.orderBy("id", "vector").limit(1).collect()
    size = len(first[0].vector) if first else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components do not divide into {parts} parts")
    width = size // parts
    found = usable(found, size, "vector")
    seeds = pa.array([r.vector for r in found.orderBy("id", "vector").limit(entries).collect()], pa.list_(pa.float64()))
    books = _integer_parts(seeds, parts, width, scale)
    count = books.shape[1]

    def totals(batches):
        """Per codebook slot of this task: the sum of its parts' components, then their number."""
        slots = np.zeros((parts, count, width + 1), np.int64)
        for batch in batches:
            for total, book, part in zip(slots, books, _integer_parts(batch.column(0), parts, width, scale)):
                entry, _ = nearest_entries(part, book)
                np.add.at(total, entry, np.column_stack([part, np.ones(len(part), np.int64)]))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(slots.size)), pa.array(slots.ravel())], ["slot", "total"])

    for _ in range(rounds if count else 0):
        sums = found.select("vector").mapInArrow(totals, "slot long, total long").groupBy("slot").agg(F.sum("total")).orderBy("slot").collect()
        moved = np.array([r[1] for r in sums], np.int64).reshape(parts, count, width + 1)
        used = moved[..., -1:] > 0
        books = np.where(used, moved[..., :-1] // np.maximum(moved[..., -1:], 1), books)
    return books


def encode(rows: DataFrame, codebooks: np.ndarray, scale: int = 4096, vector_col: str = "embedding") -> DataFrame:
    """Add ``entries``, the nearest entry of each part, and ``error``, the squared distances' sum.

    All columns of ``rows`` stay but the vector. Rows without a usable vector are left
    out; repeated rows stay repeated; an empty table gives no rows.
    """
    parts, _, width = codebooks.shape
    others = [f for f in rows.schema.fields if f.name not in (vector_col, "entries", "error")]

    def run(batches):
        for batch in batches:
            found = [nearest_entries(part, book) for part, book in zip(_integer_parts(batch.column(0), parts, width, scale), codebooks)]
            entry = np.column_stack([f[0] for f in found]).astype(np.int32)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(entry.ravel()), parts).cast(pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], codes, pa.array(sum(f[1] for f in found))], [*batch.schema.names[1:], "entries", "error"])

    schema = rows.select(*[F.col(f"`{f.name}`") for f in others], F.lit(None).cast("array<int>").alias("entries"), F.lit(None).cast("long").alias("error")).schema
    return usable(rows, parts * width, vector_col).select(vector_col, *[F.col(f"`{f.name}`") for f in others]).mapInArrow(run, schema)


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
