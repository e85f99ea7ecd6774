"""Document quality from rule statistics and an isolation forest.

Two fixed rules reject short and repetitive documents. For the others, an
isolation forest looks at the rules' statistics together: a document that random
splits separate from the rest after few steps is unlike ordinary text. The score
from which a document is rejected is calibrated on labelled rows.

The forest is fitted on a bounded sample (about ``trees * rows_per_tree`` documents, by hashed id); the
statistics, scores and the calibration cover all rows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.checkpoints import checkpointed
from timeledger.llm.words import word_blocks

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper")
SCORE_STEPS = 1000
NOTHING_REJECTED = SCORE_STEPS + 1
SAMPLE_STEPS = 1 << 40
EULER = 0.5772156649


def repeated_window_words(text: bytes) -> tuple[int, int]:
    """Number of words, and of those in 3-word windows that occur twice or more."""
    number: defaultdict[bytes, int] = defaultdict(count().__next__)
    ids = np.concatenate([np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in word_blocks(text)] or [np.empty(0, np.int64)])
    if len(ids) < 4:
        return len(ids), 0
    pairs = ids[:-2] * len(number) + ids[1:-1]
    if len(number) >= 1 << 21:  # keep the key within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs * len(number) + ids[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return len(ids), 0
    starts = np.isin(windows, again)
    inside = np.zeros(len(ids), bool)
    for shift in range(3):
        inside[shift : shift + len(starts)] |= starts
    return len(ids), int(inside.sum())


def statistics(text: str) -> tuple[int, ...]:
    """The numbers named in ``STATISTICS`` for one whole text."""
    data = text.encode("utf-8", "replace")
    n_words, n_repeat = repeated_window_words(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    spaces = len(data) - len(data.translate(None, b" \t\n\r\x0b\x0c"))
    return n_words, len(text) - spaces, len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), n_repeat, len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    def run(batches):
        for batch in batches:
            rows = np.array([statistics(text.as_py() or "") for text in batch.column(1)], np.int64).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in rows.T)], ["doc_id", *STATISTICS])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, " + ", ".join(f"{s} long" for s in STATISTICS))


def shares(stats: pd.DataFrame) -> np.ndarray:
    """What the forest splits on: statistics relative to the document's size.

    Repeated lines count through the repeated windows that they make: one repeated
    line of a short text is a large share of its lines, but nothing unusual.
    """
    words, chars = (np.maximum(stats[c].to_numpy(float), 1) for c in ("n_words", "word_chars"))
    return np.stack([stats["n_symbols"] / words, stats["n_repeat_words"] / words, chars / words, stats["n_upper"] / chars], axis=1)


def mean_path(n: np.ndarray | int) -> np.ndarray:
    """Average path length of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.maximum(np.asarray(n, float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + EULER) - 2 * (n - 1) / n, (n == 2).astype(float))


class IsolationForest:
    """Random trees in flat arrays; children follow each other, leaves have feature -1."""

    def __init__(self, sample: np.ndarray, trees: int = 100, rows_per_tree: int = 256, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.size = min(rows_per_tree, len(sample))
        self.depth = int(np.ceil(np.log2(max(self.size, 2))))
        self.trees = [self._grow(sample[draw.choice(len(sample), self.size, replace=False)], draw) for _ in range(trees)]

    def _grow(self, rows: np.ndarray, draw: np.random.Generator) -> tuple[np.ndarray, ...]:
        feature, split, left, path = [], [], [], []
        waiting = [(rows, 0)]
        for rows, depth in waiting:  # grows while it is read: breadth first
            low, high = rows.min(axis=0), rows.max(axis=0)
            usable = np.flatnonzero(high > low)
            if depth >= self.depth or not len(usable):
                feature.append(-1), split.append(0.0), left.append(0), path.append(depth + float(mean_path(len(rows))))
                continue
            f = int(draw.choice(usable))
            at = draw.uniform(low[f], high[f])
            below = rows[:, f] <= at
            feature.append(f), split.append(at), left.append(len(waiting)), path.append(0.0)
            waiting += [(rows[below], depth + 1), (rows[~below], depth + 1)]
        return np.array(feature), np.array(split), np.array(left), np.array(path)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores between 0 and 1; ordinary rows lie below one half."""
        total, at_row = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, left, path in self.trees:
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, left[node] + (rows[at_row, f] > split[node]))
            total += path[node]
        return 2.0 ** (-total / len(self.trees) / max(float(mean_path(self.size)), 1e-9))


def calibrated_threshold(scored: DataFrame, labels: DataFrame, keep_good: float) -> int:
    """The score, in steps, that rejects most bad rows while at least ``keep_good`` of the good ones stay.

    Rejecting must also separate the labels: without labelled rows of both kinds
    nothing is rejected. Scores are counted in ``SCORE_STEPS`` steps, so only that many
    rows reach the driver.
    """
    step = F.floor(F.col("score") * SCORE_STEPS).cast("int").alias("step")
    rows = scored.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id").groupBy(step).agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")).collect()
    good, bad = np.zeros((2, SCORE_STEPS + 2))
    for r in rows:
        good[r["step"]], bad[r["step"]] = r["good"], r["bad"]
    if not good.sum() or not bad.sum():
        return NOTHING_REJECTED
    lost, caught = good[::-1].cumsum()[::-1] / good.sum(), bad[::-1].cumsum()[::-1] / bad.sum()
    gain = np.where(lost <= 1 - keep_good, caught - lost, -1)
    return len(gain) - 1 - int(gain[::-1].argmax()) if gain.max() > 0 else NOTHING_REJECTED


def judge_quality(docs: DataFrame, labels: DataFrame, trees: int = 100, rows_per_tree: int = 256, keep_good: float = 0.995) -> DataFrame:
    """Judge every document of ``docs`` (``doc_id``, ``text``) with the help of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``. A null text
    has no words and fails the fixed rules. Other columns are ignored; an empty table
    gives no rows.
    """
    stats = checkpointed(document_statistics(docs))
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    share = min(1.0, trees * rows_per_tree / max(stats.count(), 1))
    sample = stats.where((F.col("n_words") > 0) & (F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_STEPS)) < share * SAMPLE_STEPS)).orderBy("doc_id").toPandas()
    forest = docs.sparkSession.sparkContext.broadcast(IsolationForest(shares(sample), trees, rows_per_tree) if len(sample) else None)

    @F.pandas_udf("double")
    def score(columns: pd.DataFrame) -> pd.Series:
        return pd.Series(forest.value.scores(shares(columns)) if forest.value and len(columns) else np.zeros(len(columns)))

    scored = checkpointed(stats.withColumn("score", score(F.struct(*STATISTICS))).withColumn("base_failed", base_failed))
    threshold = calibrated_threshold(scored.where("not base_failed"), labels, keep_good)
    kept = ~F.col("base_failed") & (F.floor(F.col("score") * SCORE_STEPS) < threshold)
    return scored.select("doc_id", *STATISTICS[:5], "base_failed", kept.alias("kept"), "score")
