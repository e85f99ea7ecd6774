"""Personal data: exact patterns, and a chain model for forms the patterns miss.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
forms are found by patterns. A linear-chain conditional random field over word
shapes, trained from a small labelled table and decoded by Viterbi, adds spans in
other forms (``name(at)host``, ``(555) 010-0123``). A span of the model counts only
if it has the digits or marks that its kind needs and does not touch a pattern's.

Spans are in code points, with exclusive ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from ipaddress import AddressValueError, IPv6Address

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.crf import ChainWeights, best_labels, chain_places, fit
from timeledger.llm.pii_examples import EXAMPLES

KINDS = ("email", "ip", "card", "phone")
CHAIN = 64
BLOCK_CHARS = 1 << 20  # texts decoded together
CONTEXT = 2  # words on each side of a word with a digit or an at sign
EMAIL_START = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
EMAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: from there on it would fail just as from the run's start.
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")
AT_SIGN = re.compile(r"@|[(\[](?:at|AT)[)\]]")
HINT = re.compile(r"[0-9@]|[(\[](?:at|AT)[)\]]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHAPE = str.maketrans({c: "9" for c in "0123456789"} | {chr(c): "a" for c in range(97, 123)} | {chr(c): "A" for c in range(65, 91)})

Span = tuple[int, int, int]  # kind's number, start, end


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def is_octet(part: str) -> bool:
    return part.isdecimal() and len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def is_address(text: str) -> bool:
    """A dotted IPv4 address, with or without a port, or an IPv6 address; times and ratios are neither."""
    host = text.partition(":")[0]
    if host.count(".") == 3:
        return all(map(is_octet, host.split(".")))
    try:
        return bool(IPv6Address(text))
    except AddressValueError:
        return False


def fits(kind: int, text: str) -> bool:
    """Whether a span has the digits or marks of its kind."""
    digits = NOT_DIGITS.sub("", text)
    if kind == 0:
        return bool(AT_SIGN.search(text)) and "." in text
    if kind == 1:
        return is_address(text)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 10 <= len(digits) <= 15


def email_spans(text: str) -> list[Span]:
    """Leftmost matches of a local part, an at sign and a dotted host, found from the at signs."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in EMAIL_START:
            start -= 1
        if start < at and (host := EMAIL_HOST.match(text, at + 1)):
            end = host.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """The spans that the patterns find, by kind, then start."""
    found = email_spans(text)
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(is_octet, m.group().split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if 16 <= len(d := NOT_DIGITS.sub("", m.group())) <= 19 and luhn(d)]
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGITS.sub("", m.group())) <= 15]
    return found


@lru_cache(maxsize=100_000)
def shape_features(shape: str) -> tuple[str, ...]:
    """What the model sees of a word: its shape with and without run lengths, its ends and marks.

    No form of personal data that it learns is longer than 40 characters a word, so shapes
    count up to there; ends, marks and digits are those of the whole word.
    """
    short = re.sub(r"(.)\1+", r"\1", shape)
    core = shape.strip(".,;:!?\"'|*#$%&")
    digits, marks = core.count("9"), "".join(sorted(set(re.sub(r"[a-zA-Z9]|[^\x00-\x7f]", "", core))))
    return (f"core={core[:40]}", f"short={short[:40]}", f"ends={core[:1]}{core[-1:]}", f"marks={marks}", f"digits={min(digits, 20)}", f"marks={marks} digits={min(digits, 20)}", f"letters={'a' in core or 'A' in core}")


@dataclass(frozen=True)
class SpanModel:
    features: dict[str, int]
    weights: ChainWeights

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """For each text its runs of words with the same label, looked for around digits and at signs.

        The words of all texts are labelled in one go; a chain never spans two texts.
        """
        words: list[tuple[int, int, int]] = []  # text, start, end
        tokens, lengths, number = [], [], {}
        for n, text in enumerate(texts):
            found, last = [m.span() for m in WORD.finditer(text)], -2
            for hint in (i for i, (a, b) in enumerate(found) if HINT.search(text, a, b)):
                for i in range(max(hint - CONTEXT, last + 1, 0), min(hint + CONTEXT + 1, len(found))):
                    if i > last + 1 or last < 0:
                        lengths.append(0)
                    lengths[-1] += 1
                    last, (start, end) = i, found[i]
                    words.append((n, start, end))
                    tokens.append(number.setdefault(text[start:end].translate(SHAPE), len(number)))
        spans: list[list[Span]] = [[] for _ in texts]
        i = 0
        labels = self.labels(np.array(tokens), number, np.array(lengths)) if words else []
        for length in lengths:
            end_of_run = i + length
            while i < end_of_run:
                j = i + 1
                while j < end_of_run and labels[j] == labels[i]:
                    j += 1
                if labels[i]:
                    n, start, end = words[i][0], words[i][1], words[j - 1][2]
                    if span := self.trimmed(texts[n], int(labels[i]) - 1, start, end):
                        spans[n].append(span)
                i = j
        return spans

    def labels(self, tokens: np.ndarray, number: dict[str, int], lengths: np.ndarray) -> np.ndarray:
        """The most probable label of every token, for runs of ``lengths`` tokens; ``number`` maps shapes to tokens."""
        known = [(self.features[f], t) for shape, t in number.items() for f in shape_features(shape) if f in self.features]
        feature, token = np.array(known, np.int64).reshape(-1, 2).T
        places, valid = chain_places(lengths, CHAIN)
        scores = self.weights.token_scores(feature, token, len(number))[tokens[places]]
        label = np.zeros(len(tokens), np.int64)
        label[places[valid]] = best_labels(scores, self.weights.transitions, valid)[valid]
        return label

    @staticmethod
    def trimmed(text: str, kind: int, start: int, end: int) -> Span | None:
        """The span without marks around it, if it is one of its kind."""
        while end > start and not text[end - 1].isalnum():
            end -= 1
        while start < end and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        return (kind, start, end) if fits(kind, text[start:end]) else None


def train(examples: list[str] = EXAMPLES) -> SpanModel:
    """Fit the model on texts in which ``<kind|...>`` marks the spans."""
    shapes, labels, lengths = [], [], []
    for example in examples:
        n = len(shapes)
        for part in re.split(r"(<\w+\|[^>]*>\S*)", example):
            marked = re.fullmatch(r"<(\w+)\|([^>]*)>(\S*)", part)
            words = WORD.findall(marked[2] + marked[3] if marked else part)
            shapes += [w.translate(SHAPE) for w in words]
            labels += [KINDS.index(marked[1]) + 1 if marked else 0] * len(words)
        lengths.append(len(shapes) - n)
    number = {s: i for i, s in enumerate(dict.fromkeys(shapes))}
    features: dict[str, int] = {}
    pairs = np.array([(features.setdefault(f, len(features)), i) for s, i in number.items() for f in shape_features(s)])
    places, valid = chain_places(np.array(lengths), CHAIN)
    tokens = np.array([number[s] for s in shapes])[places]
    weights = fit(pairs[:, 0], pairs[:, 1], len(features), tokens, np.where(valid, np.array(labels)[places], 0), valid, len(KINDS) + 1, iterations=150, decay=1e-3)
    return SpanModel(features, weights)


def spans_of_all(texts: Iterable[str], model: SpanModel) -> Iterator[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with the model's further ones, by kind, then start."""
    block, size = [], 0
    for text in texts:
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield from _block_spans(block, model)
            block, size = [], 0
    yield from _block_spans(block, model)


def _block_spans(texts: list[str], model: SpanModel) -> Iterator[tuple[list[Span], list[Span]]]:
    for text, further in zip(texts, model.spans(texts)):
        base = pattern_spans(text) if HINT.search(text) else []
        more = [s for s in further if all(s[2] <= b[1] or b[2] <= s[1] for b in base)]
        yield base, sorted(base + more)


def all_spans(text: str, model: SpanModel) -> tuple[list[Span], list[Span]]:
    return next(spans_of_all([text], model))


def as_text(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or run of overlapping spans, replaced by its (first) kind in brackets."""
    out, end = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{KINDS[kind]}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def find_personal_data(docs: DataFrame, examples: list[str] = EXAMPLES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """List the personal data in every whole text.

    Returns one row per input row: ``doc_id``; the number of pattern spans of each
    kind (``n_email``, ``n_ip``, ``n_card``, ``n_phone``); ``base_sha256`` of these as
    ``kind:start:end``, comma-joined; and ``spans``, all spans in the same form. A
    null text counts as empty. Other columns are ignored; rows are not shuffled.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(examples))

    def run(batches):
        for batch in batches:
            rows = []
            texts = (text.as_py() or "" for text in batch.column(1))
            for doc_id, (base, spans) in zip(batch.column(0).to_pylist(), spans_of_all(texts, model.value)):
                kinds = [s[0] for s in base]
                rows.append((doc_id, *map(kinds.count, range(len(KINDS))), hashlib.sha256(as_text(base).encode()).hexdigest(), as_text(spans)))
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.string()] * 2)], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact_personal_data(docs: DataFrame, examples: list[str] = EXAMPLES, text_col: str = "text") -> DataFrame:
    """All rows and columns, with personal data in ``text_col`` replaced by ``[kind]``. Null texts stay null."""
    model = docs.sparkSession.sparkContext.broadcast(train(examples))
    at = docs.columns.index(text_col)

    def run(batches):
        for batch in batches:
            given = batch.column(at).to_pylist()
            found = spans_of_all((t or "" for t in given), model.value)
            texts = [t if t is None else redacted(t, spans) for t, (_, spans) in zip(given, found)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(batch.num_columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
