"""Language identification that labels every word, for code-switched text.

A linear-chain conditional random field has one label per language. A word's
features are its character n-grams, its affixes (n-grams that touch the word's
edge) and its membership in each language's lexicon of frequent words. Learned
transitions carry the evidence across words; forward-backward gives each word's
language probabilities, and a document's language is the one that most of its
words are expected to be in.

The model is fitted on a bounded sample of labelled documents
(``documents_per_language``), with at most ``characters`` of each from a place that its
id decides, so that all parts of long texts are learned from. Labels exist per document only, so training chains
are spliced from runs of several documents in different languages.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timeledger.llm.crf import ChainWeights, chain_places, fit, posteriors
from timeledger.llm.words import utf8_values, word_blocks

UNDETERMINED = "und"
BUCKETS = 1 << 15
NGRAMS = (1, 2, 3, 4)
CHAIN = 64
NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def letters_of(words: list[bytes]) -> list[str]:
    """Each word in lower case without anything but letters; words hold no line feed."""
    return NOT_LETTERS.sub("", b"\n".join(words).decode("utf-8", "replace").lower()).split("\n")


def ngram_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of all words, edges included: features and the words' numbers."""
    codes = np.frombuffer(("\n" + "\n".join(words) + "\n").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    edge = codes == 10
    edges = np.cumsum(edge)
    features, owners = [], []
    for n in NGRAMS:
        ends = slice(n - 1, None)
        size = len(codes) - n + 1
        if size <= 0:
            continue
        inner = edges[n - 2 : n - 2 + size] - edges[:size] if n > 1 else np.zeros(size, int)
        whole = (inner == 0) & ~(edge[:size] & edge[ends] & (n <= 2))
        mixed = np.full(size, n, np.uint64)
        for j in range(n):
            mixed = (mixed ^ codes[j : j + size]) * MIXERS[j]
            mixed ^= mixed >> np.uint64(29)
        features.append((mixed[whole] % np.uint64(BUCKETS)).astype(np.int64))
        owners.append(edges[:size][whole] - 1)
    return np.concatenate(features), np.concatenate(owners)


@dataclass
class LanguageModel:
    languages: list[str]
    lexicons: dict[str, tuple[int, ...]]  # word: the languages among whose frequent words it is
    weights: ChainWeights | None
    memo_words: int = 250_000

    def __post_init__(self):
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[bytes, int] = {}
        self.scores = np.empty((self.memo_words, len(self.languages)))
        self.lettered = np.empty(self.memo_words, bool)

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        feature, owner = ngram_features(words)
        known = [(BUCKETS + k, i) for i, w in enumerate(words) for k in self.lexicons.get(w, ())]
        extra = np.array(known, np.int64).reshape(-1, 2).T
        return np.concatenate((feature, extra[0])), np.concatenate((owner, extra[1]))

    def _numbers(self, words: list[bytes]) -> np.ndarray:
        """Places of the words in the memo of scores, which is refilled when full."""
        new = set(words).difference(self.memo)
        if new and len(self.memo) + len(new) > self.memo_words:
            self._forget()
            new = set(words)
        if new:
            new = list(new)
            letters = letters_of(new)
            at = slice(len(self.memo), len(self.memo) + len(new))
            self.scores[at] = self.weights.token_scores(*self.features(letters), len(new))
            self.lettered[at] = list(map(bool, letters))
            self.memo.update(zip(new, range(at.start, at.stop)))
        return np.fromiter(map(self.memo.__getitem__, words), np.int64, len(words))

    def language_sums(self, words: list[bytes], lengths: list[int]) -> np.ndarray:
        """For each run of words, how many of them are expected to be in each language."""
        number = self._numbers(words)
        places, valid = chain_places(np.array(lengths), CHAIN)
        chosen = number[places]
        valid_letters = valid & self.lettered[chosen]
        found, _ = posteriors(self.scores[chosen], self.weights.transitions, valid)
        by_chain = (found * valid_letters[:, :, None]).sum(axis=1)
        run = np.repeat(np.arange(len(lengths)), -(-np.array(lengths) // CHAIN))
        return np.stack([np.bincount(run, by_chain[:, k], len(lengths)) for k in range(len(self.languages))], axis=1)

    def predict(self, texts: list[bytes], batch_words: int = 50_000) -> tuple[list[str], list[float]]:
        """Language and its share of the words, for each whole text."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        words: list[bytes] = []
        owners: list[int] = []
        lengths: list[int] = []

        def flush() -> None:
            if words:
                np.add.at(sums, owners, self.language_sums(words, lengths))
            words.clear(), owners.clear(), lengths.clear()

        for i, text in enumerate(texts):
            for block in word_blocks(text):
                for start in range(0, len(block), batch_words):
                    part = block[start : start + batch_words]
                    words.extend(part)
                    owners.append(i)
                    lengths.append(len(part))
                    if len(words) >= batch_words:
                        flush()
        flush()
        total, best = sums.sum(axis=1), sums.argmax(axis=1)
        found = total > 0
        share = np.where(found, sums.max(axis=1) / np.where(found, total, 1), 0.0)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, found)], np.minimum(share, 1).tolist()


def train(rows: list[tuple[str, str]], chains: int = 2500, mean_run: int = 20, lexicon_words: int = 300, seed: int = 7) -> LanguageModel:
    """Fit a model on ``(language, text)`` rows by splicing runs of different documents into chains."""
    texts: dict[str, list[list[str]]] = {}
    for language, text in sorted(rows):
        if words := [w for w in letters_of(text.encode().split()) if w]:
            texts.setdefault(language, []).append(words)
    languages = sorted(texts)
    if not languages:
        return LanguageModel([], {}, None)
    lexicons: dict[str, tuple[int, ...]] = {}
    for k, language in enumerate(languages):
        for word, _ in Counter(w for words in texts[language] for w in words).most_common(lexicon_words):
            lexicons[word] = (*lexicons.get(word, ()), k)
    model = LanguageModel(languages, lexicons, None)
    draw = np.random.default_rng(seed)
    number: dict[str, int] = {}
    tokens, labels = np.zeros((2, chains, CHAIN), np.int64)
    for c in range(chains):
        at = 0
        while at < CHAIN:
            k = int(draw.integers(len(languages)))
            words = texts[languages[k]][int(draw.integers(len(texts[languages[k]])))]
            start = int(draw.integers(len(words)))
            for word in words[start : start + min(CHAIN - at, 1 + int(draw.geometric(1 / mean_run)))]:
                tokens[c, at], labels[c, at] = number.setdefault(word, len(number)), k
                at += 1
    feature, token = model.features(list(number))
    model.weights = fit(feature, token, BUCKETS + len(languages), tokens, labels, np.ones(tokens.shape, bool), len(languages))
    return model


def labelled_sample(docs: DataFrame, allowed: Column, documents_per_language: int = 300, characters: int = 4000) -> list[tuple[str, str]]:
    """A bounded sample of labelled rows: of each language, the documents with the smallest hashed ids.

    Of a text with more than ``characters``, that many in a row are taken from anywhere in it.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & allowed)
    chosen = labelled.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= documents_per_language)
    start = F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.length("text") - characters, F.lit(0)) + 1) + 1
    rows = docs.select("doc_id", F.col("text").substr(start.cast("int"), F.lit(characters)).alias("text")).join(F.broadcast(chosen.select("doc_id", "lang")), "doc_id")
    return [(r["lang"], r["text"]) for r in rows.select("lang", "text").collect()]


def with_language(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row with ``lang_pred`` and ``score`` of its whole ``text``.

    A null text and one without letters are ``und`` with score 0. Rows stay in their
    partitions; nothing is shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.lexicons, model.weights))
    loaded: list[LanguageModel] = []
    fields = [docs.schema[c] for c in keep]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + ["lang_pred string", "score double"])

    def run(batches):
        if not loaded:
            loaded.append(LanguageModel(*shared.value))
        for batch in batches:
            language, score = loaded[0].predict(utf8_values(batch.column(len(keep))))
            columns = [batch.column(i) for i in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(language, pa.string()), pa.array(score, pa.float64())], [*keep, "lang_pred", "score"])

    return docs.select(*keep, F.col("text").alias("whole text")).mapInArrow(run, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept away from training, so that accuracy can be measured on it."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def identify_languages(docs: DataFrame, documents_per_language: int = 300, characters: int = 4000) -> DataFrame:
    """Predict the language of every document from its text alone.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row per input row:
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``. Without labelled rows
    every prediction is ``und``. An empty table gives no rows. The model learns from
    up to ``characters`` of each of ``documents_per_language`` documents; predictions
    read whole texts.
    """
    model = train(labelled_sample(docs, ~held_out(), documents_per_language, characters))
    return with_language(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
