"""Landing one CSV file that is larger than any machine's memory.

Spark reads the file in blocks that end at line ends, but a line end may lie inside a
quoted field. A first pass finds out, for each block, how it ends if it starts outside
a quoted field and if it starts inside one. Chained from the first block on, these
answers say where each block really starts, and whether the file's quotes are closed.
In a second pass every block is parsed alone. The parts of records that cross blocks
are put together again afterwards; there is at most one such record per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.sources.csv import LINE_COLUMNS, OpenQuote, RejectedFile, bound_columns, field_pattern, line_batches, records

#: Marks the part of a record that is the file's header.
HEADER = -1
SPLITS = {"spark.sql.files.minPartitionNum": "1", "spark.sql.files.openCostInBytes": "0"}
PARSED = "block long, owner long, part long, text string, " + ", ".join(f"`{c}` string" for c in LINE_COLUMNS)


@contextmanager
def _fixed_blocks(spark: SparkSession, block_bytes: int):
    """Both passes must see the same blocks, however many executors there are by then."""
    wanted = {**SPLITS, "spark.sql.files.maxPartitionBytes": str(block_bytes)}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


class Quotes:
    """Where records end in text that consists of whole lines."""

    def __init__(self, sep: str):
        field, ends = field_pattern(sep), r"(?:\r\n|[\r\n])"
        self.fields = re.compile(rf"(?:{field}(?:{re.escape(sep)}|{ends}))*+")
        self.record_rest = re.compile(rf'(?:[^"]++|"")*+"[^{re.escape(sep)}\r\n]*+(?:{re.escape(sep)}{field})*+{ends}')

    def record_end(self, text: str) -> int | None:
        """Where the record ends whose quoted field is open at the start, or None."""
        found = self.record_rest.match(text)
        return found.end() if found else None

    def after(self, text: str, inside: bool) -> tuple[bool, bool]:
        """Whether a quoted field is open at the end, and whether the record open at the start has ended."""
        start = self.record_end(text) if inside else 0
        if start is None:
            return True, False
        return self.fields.match(text, start).end() < len(text), True


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, str]]:
    """The lines of each block in a batch as one text."""
    blocks, lines = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    start = 0
    for i in range(1, len(blocks) + 1):
        if i == len(blocks) or blocks[i] != blocks[start]:
            yield blocks[start], "\n".join(lines[start:i]) + "\n"
            start = i


def _block_ends(sep: str):
    """For each block and way of starting: how it ends, and whether the open record ended in it."""

    def run(batches):
        quotes, found = Quotes(sep), {}
        for batch in batches:
            for block, text in _texts(batch):
                state = found.setdefault(block, [(False, True), (True, False)])
                after = {inside: quotes.after(text, inside) for inside in {s[0] for s in state}}
                found[block] = [(after[inside][0], ended or after[inside][1]) for inside, ended in state]
        yield pa.RecordBatch.from_pylist(
            [{"block": b, "inside": bool(i), "ends_inside": s[0], "ended": s[1]} for b, states in found.items() for i, s in enumerate(states)],
            pa.schema([("block", pa.int64()), ("inside", pa.bool_()), ("ends_inside", pa.bool_()), ("ended", pa.bool_())]),
        )

    return run


def block_starts(lines: DataFrame, sep: str) -> dict[int, int | None]:
    """Per block the block in which the record open at its start began, or None.

    One entry per block, so some hundred thousand for a file of many terabytes.
    """
    ends: dict[int, dict] = {}
    for r in lines.mapInArrow(_block_ends(sep), "block long, inside boolean, ends_inside boolean, ended boolean").collect():
        ends.setdefault(r.block, {})[r.inside] = r
    owners, owner = {}, None
    for block in sorted(ends):
        owners[block] = owner
        end = ends[block][owner is not None]
        owner = None if not end.ends_inside else block if end.ended else owner
    if owner is not None:
        raise RejectedFile("unclosed quote")
    return owners


def _header(lines: DataFrame, sep: str) -> list[str] | None:
    """The first record of the file, from as few lines as it takes."""
    wanted, found = 1, []
    while len(found) == wanted or wanted == 1:
        wanted *= 8
        found = lines.select("value").head(wanted)
        try:
            if header := next(records("\n".join(r.value for r in found) + "\n", sep), None):
                return header
        except OpenQuote:
            pass
    return None


def _pieces(owners: dict[int, int | None], names: list[str], sep: str):
    """Each block's lines, and the parts of records that it shares with other blocks."""
    schema = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("part", pa.int64()), ("text", pa.string()), *((c, pa.string()) for c in LINE_COLUMNS)])

    def shared(block: int, owner: int, number: int, text: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"block": block, "owner": owner, "part": number, "text": text}], schema)

    def run(batches):
        quotes, block, owner, number, going_on, header = Quotes(sep), None, None, 0, "", False

        def complete(text: str) -> Iterator[list[str]]:
            nonlocal going_on
            try:
                yield from records(text, sep)
            except OpenQuote as e:
                going_on = text[e.start :]

        for batch in batches:
            for at, text in _texts(batch):
                if at != block:
                    if going_on:
                        yield shared(block, block, HEADER if header else number, going_on)
                    block, owner, number, going_on, header = at, owners[at], 0, "", at == 0
                if owner is not None:
                    end = quotes.record_end(text)
                    yield shared(block, owner, number, text[:end])
                    number += 1
                    if end is None:
                        continue
                    owner, text = None, text[end:]
                text, going_on = going_on + text, ""
                rows = complete(text)
                if header:
                    header = next(rows, None) is None
                for columns in line_batches(rows, names, sep):
                    count = len(columns[0])
                    yield pa.RecordBatch.from_arrays([pa.array([block] * count), *(pa.nulls(count, t) for t in schema.types[1:4]), *columns], schema=schema)
        if going_on:
            yield shared(block, block, HEADER if header else number, going_on)

    return run


def _joined(names: list[str], sep: str):
    """The lines of records that cross blocks."""

    def run(batches):
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for columns in line_batches(records(text, sep), names, sep):
                    yield pa.RecordBatch.from_arrays(columns, LINE_COLUMNS)

    return run


def land_large_file(spark: SparkSession, path: str, feed: str, batch_id: int, root: str, sep: str = ",", block_bytes: int = 128 << 20) -> DataFrame:
    """Land one CSV file of any size under ``root`` and return its lines.

    The rules are those of ``land_deliveries``. A file that cannot be bound to its feed
    raises ``RejectedFile`` before anything is landed. ``line_id`` is unique in the file;
    lines keep no order. A line end inside quotes may be anywhere; only a single record,
    and lines that end in CR alone, must fit a task's memory.
    """
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_block_start").alias("block"), "value")
    with _fixed_blocks(spark, block_bytes):
        owners = block_starts(lines, sep)
        names = bound_columns(_header(lines, sep), feed)
        parsed = lines.mapInArrow(_pieces(owners, names, sep), PARSED).withColumn("line_id", F.monotonically_increasing_id())
        parsed.withColumn("whole", F.col("text").isNull()).write.partitionBy("whole").parquet(f"{root}/parsed")
    stored = spark.read.schema(parsed.withColumn("whole", F.lit(True)).schema).parquet(f"{root}/parsed")
    crossing = stored.where("not whole").groupBy("owner").agg(F.array_sort(F.collect_list(F.struct("block", "part", "text"))).alias("parts"))
    texts = crossing.where(F.col("parts")[0]["part"] != HEADER).select(F.array_join("parts.text", "").alias("text"))
    # They are numbered downward from -1, the others upward from 0.
    rest = texts.mapInArrow(_joined(names, sep), ", ".join(f"`{c}` string" for c in LINE_COLUMNS)).withColumn("line_id", -1 - F.monotonically_increasing_id())
    rest.write.parquet(f"{root}/crossing")
    found = stored.where("whole").select("line_id", *LINE_COLUMNS).unionByName(spark.read.schema(rest.schema).parquet(f"{root}/crossing"))
    return found.select(F.lit(feed).alias("feed"), F.lit(batch_id).cast("long").alias("batch_id"), "line_id", *LINE_COLUMNS)
