"""Token counts under a unigram vocabulary, without tokenising every word.

The number of tokens of a text is the sum over its words (pre-tokens) of the
pieces in each word's most probable segmentation. Distinct words are inserted in a
trie whose nodes hold the forward score and piece count of their prefix, so a
prefix that many words share is scored once. A word's count is what its last node
holds.

The vocabulary is a SentencePiece model file with byte fallback. Piece ids follow
frequency, so a piece's probability is taken from its rank by Zipf's law. Nothing
is trained.
"""

from __future__ import annotations

import math
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeledger.llm.words import utf8_values, word_blocks

WORD_START = "▁"


def zipf_scores(model_bytes: bytes) -> dict[str, float]:
    """Log-probabilities of a model's ordinary pieces, by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=model_bytes)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 1) for r in range(len(ids))))
    return {model.id_to_piece(i): -math.log(r + 1) - total for r, i in enumerate(ids)}


class PrefixTrie:
    """Words in a trie; each node keeps the best segmentation of its prefix.

    A character that no piece covers becomes its UTF-8 bytes, one token each, at a
    score below every piece. The trie is emptied when it has ``max_nodes``, and holds
    the first ``max_depth`` characters of a word; the rest of a longer one is scored
    from the last few prefixes alone.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 1_000_000, max_depth: int = 1000):
        self.pieces = scores
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.max_nodes, self.max_depth = max_nodes, max_depth
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.score, self.count = [0.0], [0]

    def insert(self, word: str) -> int:
        """The number of tokens of ``word``, computing only prefixes not met before."""
        if len(self.score) > self.max_nodes:
            self.clear()
        children, score, count, pieces = self.children, self.score, self.count, self.pieces
        node = 0
        last = deque([(0.0, 0)], self.longest)  # score and count of the prefixes that a piece can follow
        for end, character in enumerate(word, 1):
            known = children[node].get(character) if end <= self.max_depth else None
            if known is None:
                n = len(character.encode("utf-8", "replace"))
                best, tokens = last[-1][0] + n * self.byte_score, last[-1][1] + n
                for start in range(max(0, end - self.longest), end):
                    piece = pieces.get(word[start:end])
                    if piece is not None and last[start - end][0] + piece > best:
                        best, tokens = last[start - end][0] + piece, last[start - end][1] + 1
                last.append((best, tokens))
                if end <= self.max_depth:
                    children[node][character] = node = len(score)
                    children.append({}), score.append(best), count.append(tokens)
            else:
                node = known
                last.append((score[node], count[node]))
        return last[-1][1]


class TokenCounter:
    """Counts for whole texts with a bounded memo of word counts."""

    def __init__(self, scores: dict[str, float], memo_words: int = 250_000):
        self.trie, self.memo_words, self.memo = PrefixTrie(scores), memo_words, {}

    def count(self, text: bytes) -> tuple[int, int]:
        """Number of words and of tokens."""
        n_words = n_tokens = 0
        for words in word_blocks(text):
            new = set(words).difference(self.memo)
            if len(self.memo) + len(new) > self.memo_words:
                self.memo.clear()
                new = set(words)
            for word in sorted(new):
                self.memo[word] = self.trie.insert(WORD_START + word.decode("utf-8", "replace"))
            n_words += len(words)
            n_tokens += sum(map(self.memo.__getitem__, words))
        return n_words, n_tokens


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count the tokens of every whole text.

    Returns one row per input row: ``doc_id``, ``n_words`` and ``n_tokens``. Null and empty
    texts have none. Other columns are ignored; rows are not shuffled.
    """
    with open(model_path, "rb") as f:
        scores = docs.sparkSession.sparkContext.broadcast(zipf_scores(f.read()))  # the vocabulary's size

    def run(batches):
        counter = TokenCounter(scores.value)
        for batch in batches:
            counts = np.array([counter.count(text) for text in utf8_values(batch.column(1))], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["doc_id", "n_words", "n_tokens"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, n_words long, n_tokens long")
