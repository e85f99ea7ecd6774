"""Near-duplicate detection with SimHash fingerprints.

Every text gets a 64-bit fingerprint: the majority, bit by bit, of the XXH64
hashes of its word shingles. Texts are linked when their fingerprints differ in
at most ``max_bits`` bits.

How links are found without comparing all pairs:

1. Equal fingerprints are collapsed, so exact copies cost nothing further.
2. A fingerprint is cut into segments of two bits, and embedded as the vector of
   the segments' bit counts. The Manhattan distance of two vectors never exceeds
   the number of differing bits. Counts are kept in unary (0, 01, 11), which makes
   the Manhattan distance the bit count of one XOR.
3. The segments form ``max_bits + GROUPS_AGREEING`` groups. Two vectors within
   Manhattan distance ``max_bits`` agree exactly on ``GROUPS_AGREEING`` groups at
   least, so joining on the grid cells of all such choices finds every candidate.
4. Candidates pass the Manhattan bound, then the exact count of differing bits.

Cells with more than ``dense_cell`` fingerprints would need quadratic work. Their
members are linked through midpoints instead: two fingerprints are within
``max_bits`` exactly if the balls of half that radius around them meet, so each is
joined to one centre per ball point. That takes a fixed number of rows per
fingerprint and finds the same components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from timeledger.llm.checkpoints import checkpointed
from timeledger.llm.components import connected_components
from timeledger.llm.words import utf8_values, word_blocks

BITS = 64
SEGMENT_BITS = 2
GROUPS_AGREEING = 3
HASH_SEED = 42
LOW_BITS = 0x5555555555555555


def shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``shingle_words`` words, or of all words if there are fewer."""
    held: list[bytes] = []
    whole = True
    for words in word_blocks(text):
        words = held + words
        if len(words) >= shingle_words:
            whole = False
            joined = b" ".join(words)
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            starts = np.concatenate(([0], ends))[: len(words) - shingle_words + 1]
            stops = ends[shingle_words - 1 :] - 1
            yield np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), stops.tolist())], np.uint64)
            held = words[len(words) - shingle_words + 1 :]
        else:
            held = words
    if whole and held:
        yield np.array([xxh64_intdigest(b" ".join(held), HASH_SEED)], np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in more than half of the shingle hashes; 0 for a text without words."""
    n, ones = 0, np.zeros(BITS, np.int64)
    for hashes in shingle_hashes(text.lower(), shingle_words):  # bytes: only A-Z change
        n += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` as a signed long and the columns ``keep``."""
    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)

    def run(batches):
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in utf8_values(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), *batch.columns[2:]], ["doc_id", "fingerprint", *keep])

    return docs.select(F.col(id_col).cast("long"), text_col, *keep).mapInArrow(run, "doc_id long, fingerprint long" + kept)


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def segment_counts(fingerprint: Column) -> Column:
    """The bit count of every two-bit segment, in unary, in the segment's own place."""
    upper = F.shiftrightunsigned(fingerprint, 1)
    low = F.lit(LOW_BITS)
    return F.shiftleft(fingerprint.bitwiseAND(upper).bitwiseAND(low), 1).bitwiseOR(fingerprint.bitwiseOR(upper).bitwiseAND(low))


def cell_masks(max_bits: int) -> list[int]:
    """For each choice of groups that may agree, the bits of their segments."""
    groups = max_bits + GROUPS_AGREEING
    members = np.array_split(np.arange(BITS // SEGMENT_BITS), groups)
    masks = [sum((1 << SEGMENT_BITS) - 1 << SEGMENT_BITS * int(s) for s in m) for m in members]
    return [_signed(sum(choice)) for choice in combinations(masks, GROUPS_AGREEING)]


def ball(radius: int) -> list[int]:
    """All words with at most ``radius`` bits set."""
    return [_signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(BITS), r)]


def links(distinct: DataFrame, max_bits: int, dense_cell: int = 8192) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all those within ``max_bits``."""
    embedded = distinct.select("fingerprint", segment_counts(F.col("fingerprint")).alias("counts"))
    cells = embedded.withColumn("mask", F.explode(F.array(*map(F.lit, cell_masks(max_bits))))).withColumn("cell", F.col("counts").bitwiseAND(F.col("mask"))).repartition("mask", "cell")
    dense = cells.groupBy("mask", "cell").count().where(F.col("count") > dense_cell).select("mask", "cell")
    sparse = cells.join(dense, ["mask", "cell"], "left_anti")
    a, b = sparse.alias("a"), sparse.alias("b")
    differ = lambda column: F.bit_count(F.col(f"a.{column}").bitwiseXOR(F.col(f"b.{column}")))
    same_cell = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.cell") == F.col("b.cell"))
    near = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (differ("counts") <= max_bits) & (differ("fingerprint") <= max_bits)
    pairs = a.join(b, same_cell & near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
    return pairs.union(midpoint_links(cells.join(dense, ["mask", "cell"], "left_semi").select("fingerprint").distinct(), max_bits))


def midpoint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links of each fingerprint to one centre at every point of the ball around it.

    At a point, the centre is the smallest fingerprint within the smaller half of
    the distance; all others lie within the larger half, so each link is true. A
    point has no more fingerprints than its ball has points.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2
    points = distinct.withColumn("step", F.explode(F.array(*map(F.lit, ball(outer))))).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("point"), (F.bit_count("step") <= inner).alias("inside"))
    centre = F.min(F.when(F.col("inside"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    return points.select(F.col("fingerprint").alias("a"), centre.alias("b")).where("a <> b").distinct()


def near_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text", dense_cell: int = 8192, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint every whole text and label the groups that links connect.

    Returns one row per input row: ``doc_id``, ``fingerprint`` as a signed long,
    ``component``, which is one fingerprint of the group and so tells groups apart
    even if a ``doc_id`` is in several, ``component_id``, the group's smallest
    ``doc_id``, and the columns ``keep``.
    """
    marked = checkpointed(fingerprints(docs, shingle_words, id_col, text_col, keep))
    distinct = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(links(distinct, max_bits, dense_cell)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = grouped.join(first, "component").select("fingerprint", "component", "component_id")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component", "component_id", *keep)


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text", dense_cell: int = 8192) -> DataFrame:
    """Fingerprint every whole text and group the documents that links connect.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest ``doc_id`` that links reach, its own
    included. Null and word-free texts have fingerprint zero and are linked like any
    other; repeated rows stay repeated; other columns are ignored; an empty table
    gives no rows.
    """
    groups = near_groups(docs, shingle_words, max_bits, id_col, text_col, dense_cell)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
