"""BPE encoding and decoding in batched numpy merge rounds.

The vocabulary file is a byte-level BPE with word ends (lower case, white
space dropped) in the format of the tokenizers library; the ids and the decoded
text are the same as that library's.

How a batch is encoded:

* Texts are cut at white space. No token crosses white space, so a chunk's ids
  never depend on its neighbours and each distinct chunk is encoded once per
  worker (a bounded memo, refilled from scratch when full).
* Chunks not met yet are normalised and split into pieces. The symbols of all
  pieces lie in one flat array. Each round finds the lowest-ranked pair of every
  piece, merges it, and looks up only the pairs that the merges changed, by
  binary search over the sorted pair keys.
* Characters that Python's tables don't know yet may be letters to the library, so it
  splits the few chunks that hold them.

Null texts count as empty; an empty text has no ids and decodes to an empty
text. Repeated documents give repeated rows. Very long texts are read in blocks.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from timeledger.llm.words import utf8_values, word_blocks

#: What the vocabulary's file states as its split pattern, and the line feeds between chunks.
PIECES = regex.compile(r"\n|'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NO_PAIR = np.iinfo(np.int32).max
WORD_END = "</w>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    table = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The segments ``which`` of ``flat``, one after another, and their lengths."""
    n = lengths[which]
    ends = np.cumsum(n)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(starts[which] - (ends - n), n)], n


def starts_of(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


@cache
def unassigned() -> np.ndarray:
    """For each code point, whether this Python's Unicode tables lack it."""
    return np.fromiter((unicodedata.category(chr(c)) == "Cn" for c in range(0x110000)), bool, 0x110000)


class WordBPE:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, vocabulary_json: str, memo_words: int = 250_000, batch_words: int = 100_000):
        spec = json.loads(vocabulary_json)
        vocab = spec["model"]["vocab"]
        self.memo_words, self.batch_words = memo_words, batch_words
        library = Tokenizer.from_str(vocabulary_json)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self.tokens = {i: t.encode() for t, i in vocab.items()} | {i: t.encode() for t, i in self.specials.items()}
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left = np.array([vocab[a] for a, _ in merges], np.int64)
        right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        # A merge whose product takes part in an earlier merge must run alone: what it
        # makes may come before its next occurrence in the same word.
        earliest = np.full(max(self.tokens) + 1, NO_PAIR, np.int64)
        ranks = np.arange(len(merges))
        np.minimum.at(earliest, left, ranks)
        np.minimum.at(earliest, right, ranks)
        self.one_at_a_time = earliest[self.merged] < ranks
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[bytes, int] = {}
        self.used = 0
        self.flat = np.empty(4 * self.memo_words, np.uint32)
        self.starts, self.lengths = np.empty(self.memo_words, np.int64), np.empty(self.memo_words, np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_PAIR)

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all (non-empty) pieces, one after another, and the number of ids of each."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        if not len(sizes):
            return np.empty(0, np.int64), sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        begins, last = starts_of(sizes), np.cumsum(sizes) - 1
        symbol = self.inner[data]
        symbol[last] = self.final[data[last]]
        piece = np.repeat(np.arange(len(pieces)), sizes)
        rank = np.full(len(symbol), NO_PAIR, np.int32)
        rank[:-1] = self._ranks(symbol[:-1], symbol[1:])
        rank[last] = NO_PAIR
        result, counts = np.full(len(symbol), -1, np.int64), np.zeros(len(pieces), np.int64)
        while len(symbol):
            first = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            size = np.diff(np.append(first, len(symbol)))
            best = np.minimum.reduceat(rank, first)
            done = best == NO_PAIR
            if done.any():
                over = np.repeat(done, size)
                place = np.repeat(begins[piece[first]] - first, size) + np.arange(len(symbol))
                result[place[over]] = symbol[over]
                counts[piece[first[done]]] = size[done]
                symbol, piece, rank = symbol[~over], piece[~over], rank[~over]
                best, size = best[~done], size[~done]
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == np.repeat(best, size))
            # In "aaa" the pairs overlap: every other one of a run merges, from the left.
            new_run = np.concatenate(([True], np.diff(at) != 1))
            in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            first_of_piece = np.concatenate(([True], piece[at[1:]] != piece[at[:-1]]))
            at = at[(in_run % 2 == 0) & (first_of_piece | ~self.one_at_a_time[rank[at]])]
            symbol[at] = self.merged[rank[at]]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, piece, rank = symbol[keep], piece[keep], rank[keep]
            at = at - np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            nxt = np.minimum(changed + 1, len(symbol) - 1)
            inside = (nxt > changed) & (piece[nxt] == piece[changed])
            rank[changed] = np.where(inside, self._ranks(symbol[changed], symbol[nxt]), NO_PAIR)
        return result[result >= 0], counts

    def _split_special(self, chunks: list[bytes]) -> Iterator[list[str]]:
        """Chunks as text, cut so that each special token stands alone."""
        for chunk in chunks:
            text = chunk.decode("utf-8", "replace")
            yield [part for part in self.special_pattern.split(text) if part] if self.special_pattern else [text]

    def _pieces(self, chunks: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Normalised pieces of all chunks, one after another, and the number of each chunk's.

        Chunks hold no line feed, so all of them are normalised and split as the
        lines of one text.
        """
        text = b"\n".join(chunks).decode("utf-8", "replace")
        if not text.isascii():
            codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
            found = np.flatnonzero(unassigned()[codes])
            if len(found):
                rare = np.zeros(len(chunks), bool)
                rare[np.searchsorted(np.flatnonzero(codes == ord("\n")), found)] = True
                return self._pieces_with_rare(chunks, rare.tolist())
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would pick a final sigma by context
        pieces = PIECES.findall(text.lower())
        line_end = np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))
        upto = np.append(np.flatnonzero(line_end), len(pieces))
        counts = np.diff(upto, prepend=-1) - 1
        return [p for p in pieces if p != "\n"], counts

    def _pieces_with_rare(self, chunks: list[bytes], rare: list[bool]) -> tuple[list[str], np.ndarray]:
        """The same where the library splits the chunks marked as ``rare``."""
        common, sizes = self._pieces([c for c, r in zip(chunks, rare) if not r]) if not all(rare) else ([], [])
        common, sizes, pieces, counts = iter(common), iter(sizes), [], []
        for chunk, is_rare in zip(chunks, rare):
            if is_rare:
                text = self.normalizer.normalize_str(chunk.decode("utf-8", "replace"))
                found = [text[a:b] for _, (a, b) in self.pre_tokenizer.pre_tokenize_str(text)]
            else:
                found = list(islice(common, int(next(sizes))))
            pieces += found
            counts.append(len(found))
        return pieces, np.array(counts, np.int64)

    def _learn(self, chunks: list[bytes]) -> None:
        """Add chunks that are not in the memo."""
        special = [c for c in chunks if b"<|" in c and self.special_pattern and self.special_pattern.search(c.decode("utf-8", "replace"))]
        if special:
            chunks = list(set(chunks).difference(special))
            self._learn(chunks)
            for chunk, parts in zip(special, self._split_special(special)):
                ids = [np.array([self.specials[p]]) if p in self.specials else self._merge_chunks([p.encode()])[0] for p in parts]
                self._add([chunk], np.concatenate(ids), np.array([sum(map(len, ids))]))
        elif chunks:
            self._add(chunks, *self._merge_chunks(chunks))

    def _add(self, chunks: list[bytes], ids: np.ndarray, counts: np.ndarray) -> None:
        n, used = len(self.memo), self.used + len(ids)
        if n + len(chunks) > len(self.lengths):  # one batch may hold more distinct words than the memo keeps
            more = n + len(chunks) - len(self.lengths)
            self.starts, self.lengths = (np.concatenate((x, np.empty(more, np.int64))) for x in (self.starts, self.lengths))
        if used > len(self.flat):
            self.flat = np.concatenate((self.flat, np.empty(used, np.uint32)))
        self.flat[self.used : used] = ids
        self.lengths[n : n + len(chunks)] = counts
        self.starts[n : n + len(chunks)] = self.used + starts_of(counts)
        self.memo.update(zip(chunks, range(n, n + len(chunks))))
        self.used = used

    def _merge_chunks(self, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        pieces, sizes = self._pieces(chunks)
        index = {p: i for i, p in enumerate(dict.fromkeys(pieces))}
        flat, counts = self.merge_pieces([p.encode() for p in index])
        ids, n = gather(flat, starts_of(counts), counts, np.fromiter(map(index.__getitem__, pieces), np.int64, len(pieces)))
        ends, upto = np.concatenate(([0], np.cumsum(n))), np.concatenate(([0], np.cumsum(sizes)))
        return ids, np.diff(ends[upto])

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        new = set(words).difference(self.memo)
        if new and len(self.memo) + len(new) > self.memo_words:
            self._forget()
            new = set(words)
        if new:
            self._learn(list(new))
        which = np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))
        return gather(self.flat, self.starts, self.lengths, which)

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """The ids of each UTF-8 text, in order."""
        words: list[bytes] = []
        owners: list[tuple[int, bool]] = []  # words of a block, and whether it ends its text
        held: list[np.ndarray] = []

        def flush() -> Iterator[np.ndarray]:
            ids, n = self._encode_words(words)
            ends = np.concatenate(([0], np.cumsum(n)))
            at = 0
            for count, last in owners:
                held.append(ids[ends[at] : ends[at + count]])
                at += count
                if last:
                    yield held[0] if len(held) == 1 else np.concatenate(held)
                    held.clear()
            words.clear()
            owners.clear()

        for text in texts:
            for block in word_blocks(text):
                words += block
                owners.append((len(block), False))
                if len(words) >= self.batch_words:
                    yield from flush()
            owners.append((0, True))
        yield from flush()

    def decode(self, ids: np.ndarray) -> bytes:
        """Token strings joined by spaces, as a vocabulary without a decoder is decoded."""
        return b" ".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, WordBPE] = {}


def worker_encoder(vocabulary) -> WordBPE:
    """The encoder of a broadcast vocabulary, built once per Python worker."""
    if vocabulary.value not in _LOADED:
        _LOADED.clear()
        _LOADED[vocabulary.value] = WordBPE(vocabulary.value)
    return _LOADED[vocabulary.value]


def broadcast_vocabulary(docs: DataFrame, vocabulary_path: str):
    """Ship the vocabulary file (a fixed couple of MB) to the executors."""
    with open(vocabulary_path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def round_trip(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and describe both results.

    Returns one row per input row: the id column, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers) and
    ``decoded_sha256`` (of the decoded text in UTF-8).
    """
    vocabulary = broadcast_vocabulary(docs, vocabulary_path)

    def run(batches):
        encoder = worker_encoder(vocabulary)
        for batch in batches:
            n, of_ids, of_text = [], [], []
            for ids in encoder.encode(utf8_values(batch.column(1))):
                n.append(len(ids))
                of_ids.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                of_text.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())], [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
