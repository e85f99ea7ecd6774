"""Models, fingerprints and packing against plain restatements. All texts are made up."""

import itertools
import os
import random
import re
import zlib

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from timeledger.llm import packing, quality, simhash
from timeledger.llm.crf import best_labels, posteriors

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_chain_probabilities_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(3)
    scores, transitions = rng.normal(size=(3, 4, 3)), rng.normal(size=(3, 3))
    valid = np.arange(4) < np.array([4, 1, 3])[:, None]
    marginals, counts = posteriors(scores, transitions, valid)
    best = best_labels(scores, transitions, valid)
    expected = np.zeros((3, 3))
    for chain, length in enumerate(valid.sum(axis=1)):
        labellings = list(itertools.product(range(3), repeat=length))
        value = lambda y: sum(scores[chain, t, k] for t, k in enumerate(y)) + sum(transitions[a, b] for a, b in zip(y, y[1:]))
        weights = np.exp([value(y) for y in labellings])
        weights /= weights.sum()
        for t in range(length):
            assert np.allclose(marginals[chain, t], [sum(w for y, w in zip(labellings, weights) if y[t] == k) for k in range(3)])
        for y, w in zip(labellings, weights):
            for pair in zip(y, y[1:]):
                expected[pair] += w
        assert tuple(best[chain, :length]) == max(labellings, key=value)
    assert np.allclose(counts, expected)


def plain_fingerprint(text):
    lower = "".join(c.lower() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_are_majorities_of_shingle_hashes(spark):
    rng = random.Random(5)
    texts = [None, "", " \t", "One", "one TWO three", "ÀÉ x \x0b y\x1cz a b c"] + [" ".join(rng.choices(["a", "B", "cc", "É", "d\n", "e\te"], k=rng.randint(3, 60))) for _ in range(60)]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: int(r.fingerprint, 16) for r in found.collect()} == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_sequences_hold_every_token_once_without_gaps(spark):
    rng = random.Random(6)
    texts = [None, ""] + [" ".join(rng.choices(["one", "two", "three", "ünï"], k=rng.choice([1, 5, 9, 9, 9, 40, 130]))) for _ in range(150)]
    capacity, library = 64, Tokenizer.from_file(VOCABULARY)
    ids = {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
    rows = packing.pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY, capacity).collect()
    sequences = {}
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.start == r.piece * capacity and r.ids_crc32 == zlib.crc32(part.tobytes()) and len(part) == r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    for parts in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(parts)))
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= capacity
    bins = []  # best-fit decreasing, one piece at a time
    for length in sorted((r.length for r in rows), reverse=True):
        open_bins = [b for b in range(len(bins)) if bins[b] >= length]
        at = min(open_bins, key=bins.__getitem__) if open_bins else len(bins)
        bins[at : at + 1] = [(bins[at] if open_bins else capacity) - length]
    assert len(sequences) == len(bins)


def test_forest_learns_from_labels_of_both_kinds(spark):
    rng = random.Random(7)
    words = ["plain", "words", "tell", "a", "story", "of", "some", "length", "and", "sense", "here", "today"]
    good = [" ".join(f"{rng.choice(words)}{rng.randint(0, 999)}" for _ in range(rng.randint(60, 200))) for _ in range(300)]
    junk = [" ".join(f"{rng.choice(words)}{i}#$%&|<>*" for i in range(rng.randint(60, 200))) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(good + junk)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(0, 320, 2)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs, labels).collect()}
    assert sum(kept[i] for i in range(1, 300, 2)) >= 145  # good ones without a label
    assert sum(kept[i] for i in range(301, 320, 2)) == 0  # junk without a label
