"""Reading delivered CSV files into the landing layout, without losing a field.

Every file is read with its own header: columns bind to the feed by name, in any
order, ignoring case and outer spaces; a known alias is renamed and an absent
column is NULL. Values stay text; empty ones are NULL. Fields beyond the header are
kept, comma-joined, in ``extra_field`` (an empty one gives an empty text). Empty and
all-space lines and a leading byte-order mark are skipped.

A file with an unknown feed, no header, an unknown or repeated column or a quote
that is never closed gives no lines. It is reported with the reason instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from timeledger.operators.ids import assign_dense_ids
from timeledger.schemas import FEED_SPECS

EXTRA = "extra_field"
#: The text columns of all feeds, each once, in feed order, and the extra field last.
LINE_COLUMNS = [*dict.fromkeys(c for spec in FEED_SPECS.values() for c in spec.text_columns if c != EXTRA), EXTRA]
#: A delivery's lines are numbered below this, after its batch id.
LINES_PER_BATCH = 1 << 32
#: Lines turned into columns at a time.
LINES_PER_BLOCK = 10_000


class RejectedFile(ValueError):
    """A delivered file that cannot be bound to its feed."""


def conform_feed(df: DataFrame, feed: str) -> DataFrame:
    """Bind columns by name to the feed's declared text columns."""
    spec = FEED_SPECS[feed]
    renamed = {a: c for a, c in spec.aliases.items() if a in df.columns}
    if renamed:
        df = df.withColumnsRenamed(renamed)
    unknown = [c for c in df.columns if c not in {*spec.text_columns, "line_id", "batch_id"}]
    if unknown:
        raise ValueError(f"{feed} file has unknown columns {unknown}")
    cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(T.StringType()).alias(c) for c in spec.text_columns]
    ids = [F.col(c).cast("long").alias(c) for c in ("line_id", "batch_id") if c in df.columns]
    return df.select(*ids, *cols)


class OpenQuote(RejectedFile):
    """A quote that is not closed; ``start`` is where its record begins."""

    def __init__(self, start: int):
        super().__init__("unclosed quote")
        self.start = start


def field_pattern(sep: str) -> str:
    """One field up to its separator: a quoted part, if any, and what follows it."""
    plain = rf"[^{re.escape(sep)}\r\n]*+"
    return rf'(?:"((?:[^"]++|"")*+)"({plain})|(?!")({plain}))'


def records(text: str, sep: str = ",", at: int = 0) -> Iterator[list[str]]:
    """The records of ``text`` from position ``at``, without empty and all-space lines.

    A quote that opens a field must be closed, whatever comes before it; quotes
    elsewhere are plain text.
    """
    field = re.compile(field_pattern(sep) + rf"({re.escape(sep)}|\r\n|[\r\n]|\Z)")
    while at < len(text):
        start, end, values = at, sep, []
        while end == sep:
            found = field.match(text, at)
            if found is None:
                raise OpenQuote(start)
            quoted, rest, plain, end = found.groups()
            values.append(plain if quoted is None else quoted.replace('""', '"') + rest)
            at = found.end()
        if len(values) > 1 or text[start:at].strip(" \r\n"):
            yield values


def bound_columns(header: list[str] | None, feed: str | None) -> list[str]:
    """The feed's column for each name of a header."""
    if feed not in FEED_SPECS:
        raise RejectedFile("unknown feed")
    spec = FEED_SPECS[feed]
    names = [spec.aliases.get(n, n) for n in (h.strip().lower() for h in header or ())]
    known = {c for c in spec.text_columns if c != EXTRA}
    if not known.intersection(names):
        raise RejectedFile("no header")
    if unknown := [n for n in names if n not in known]:
        raise RejectedFile(f"unknown column {unknown[0]!r}")
    if len(set(names)) < len(names):
        raise RejectedFile("repeated column")
    return names


def line_batches(rows: Iterator[list[str]], names: list[str], sep: str) -> Iterator[list[pa.Array]]:
    """Blocks of lines as one array for each of ``LINE_COLUMNS``; empty values are null."""
    width = len(names)
    while block := list(islice(rows, LINES_PER_BLOCK)):
        values = dict(zip(names, zip_longest(*(r[:width] for r in block), fillvalue=None)))
        columns = [pa.array([v or None for v in values.get(c, ())] or [None] * len(block), pa.string()) for c in LINE_COLUMNS[:-1]]
        yield [*columns, pa.array([sep.join(r[width:]) if len(r) > width else None for r in block], pa.string())]


def parse_files(files: DataFrame, sep: str = ",") -> DataFrame:
    """Parse files given as ``file_id``, ``batch_id``, ``feed`` and ``content``.

    Returns one row per line with its ``line_no`` in the file and ``rejected`` NULL, and
    one row per rejected file with the reason in ``rejected``. A file that is a value of a
    table is parsed by one task; ``large_csv`` reads a file of any size in many.
    """
    names = ["feed", "batch_id", "file_id", "line_no", "rejected", *LINE_COLUMNS]
    types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), *[pa.string()] * len(LINE_COLUMNS)]
    arrow = pa.schema(list(zip(names, types)))

    def lines(origin: list, content: str) -> Iterator[pa.RecordBatch]:
        rows, first = records(content.removeprefix("\ufeff"), sep), 0
        bound = bound_columns(next(rows, None), origin[0])
        for columns in line_batches(rows, bound, sep):
            count = len(columns[0])
            repeated = [pa.repeat(pa.scalar(v, t), count) for v, t in zip(origin, types)]
            yield pa.RecordBatch.from_arrays([*repeated, pa.array(range(first, first + count)), pa.nulls(count, pa.string()), *columns], schema=arrow)
            first += count

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                file_id, batch_id, feed, content = (batch.column(c)[i].as_py() for c in range(4))
                try:
                    yield from list(lines([feed, batch_id, file_id], content or ""))  # whole, since its end may reject it
                except RejectedFile as e:
                    yield pa.RecordBatch.from_pylist([{"feed": feed, "batch_id": batch_id, "file_id": file_id, "rejected": str(e)}], arrow)

    schema = "feed string, batch_id long, file_id long, line_no long, rejected string, " + ", ".join(f"`{c}` string" for c in LINE_COLUMNS)
    return files.select("file_id", "batch_id", "feed", "content").mapInArrow(run, schema)


def land_deliveries(files: DataFrame, root: str, sep: str = ",") -> DataFrame:
    """Land delivered files under ``root`` and return all lines.

    ``root/lines`` has one partition per feed, ``root/quarantine`` the rejected files with
    their reasons. ``line_id`` is unique over all files.
    """
    spark = files.sparkSession
    parsed = parse_files(files, sep).withColumn("line_id", F.monotonically_increasing_id())
    parsed.withColumn("landed", F.col("rejected").isNull()).write.partitionBy("landed", "feed").parquet(f"{root}/parsed")
    stored = spark.read.schema(parsed.withColumn("landed", F.lit(True)).schema).parquet(f"{root}/parsed")
    stored.where("not landed").select("file_id", "batch_id", "feed", "rejected").write.parquet(f"{root}/quarantine")
    return stored.where("landed").select("feed", "batch_id", "file_id", "line_id", *LINE_COLUMNS)


def read_csv_feed(spark: SparkSession, path: str, feed: str, batch_id: int, sep: str = ",") -> DataFrame:
    """Read one delivered CSV file (or folder of them) as landed feed lines.

    ``line_id`` is unique over all deliveries and follows file order. A rejected file
    fails the read, so nothing is lost unseen. Lines of every feed carry ``extra_field``.
    """
    texts = spark.read.text(path, wholetext=True).select(F.xxhash64("_metadata.file_path").alias("file_id"), F.lit(batch_id).cast("long").alias("batch_id"), F.lit(feed).alias("feed"), F.col("value").alias("content"))
    numbered = assign_dense_ids(parse_files(texts, sep), ["file_id", "line_no"], id_col="nth")
    if bad := numbered.where("rejected is not null").select("rejected").first():
        raise RejectedFile(f"{feed} delivery {batch_id}: {bad[0]}")
    columns = list(dict.fromkeys([*FEED_SPECS[feed].text_columns, EXTRA]))
    return numbered.select((F.col("batch_id") * LINES_PER_BATCH + F.col("nth")).alias("line_id"), "batch_id", *columns)
