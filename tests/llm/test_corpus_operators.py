"""The corpus operators against brute force, round trips and planted cases.

All texts, chats and personal data here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from timeledger.llm import chat, components, exact_dedup, html_text, language, packing, pii, quality, simhash, unigram_counts, word_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint int, length int"


def words(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, texts):
    """Documents with these texts, and extra columns whose names operators also use."""
    return spark.createDataFrame([(i, t, None, None, None, 1, 2) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(3)
    long = words(rng, 3000)
    return [None, "", " \t\n", "one", "one two three", long, long + " end", "  ".join(long.split()), long, "Ünï cödé </s> 日本", "a\x00b \x1c c"]


OPERATORS = {
    "near duplicates": lambda d: simhash.near_duplicates(d),
    "exact duplicates": lambda d: exact_dedup.exact_duplicates(d),
    "packing": lambda d: packing.pack_documents(d, VOCABULARY),
    "quality": lambda d: quality.judge_quality(d, d.select("doc_id", F.lit(1).alias("quality"))),
    "language": lambda d: language.identify_languages(d),
    "personal data": lambda d: pii.find_personal_data(d),
    "redaction": lambda d: pii.redact_personal_data(d),
    "token counts": lambda d: unigram_counts.count_tokens(d, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")),
    "round trip": lambda d: word_bpe.round_trip(d, VOCABULARY),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd_texts, name):
    docs = frame(spark, odd_texts)
    assert {r.doc_id for r in OPERATORS[name](docs).collect()} == set(range(len(odd_texts)))
    assert OPERATORS[name](docs.limit(0)).collect() == []


def brute_components(found, max_bits):
    label = dict.fromkeys(found)
    for start in sorted(found):
        if label[start] is None:
            label[start], waiting = start, [start]
            while waiting:
                a = waiting.pop()
                for b in found:
                    if label[b] is None and (found[a] ^ found[b]).bit_count() <= max_bits:
                        label[b] = start
                        waiting.append(b)
    return label


@pytest.mark.parametrize("dense_cell", [8192, 1])
@pytest.mark.parametrize("max_bits", [3, 4])
def test_links_give_the_components_of_all_pairs(spark, max_bits, dense_cell):
    rng = random.Random(max_bits)
    found = {}
    for i in range(240):
        base = found[rng.randrange(i)] if i and rng.random() < 0.7 else rng.getrandbits(64)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            base ^= 1 << bit
        found[i] = base
    signed = spark.createDataFrame([(simhash._signed(v),) for v in set(found.values())], "fingerprint long")
    label = {r.node: r.component for r in components.connected_components(simhash.links(signed, max_bits, dense_cell)).collect()}
    groups = {i: label.get(simhash._signed(v), simhash._signed(v)) for i, v in found.items()}
    wanted = brute_components(found, max_bits)
    assert len({(groups[i], wanted[i]) for i in found}) == len(set(groups.values())) == len(set(wanted.values()))


def test_fingerprint_does_not_depend_on_blocks(monkeypatch):
    text = words(random.Random(5), 500).encode()
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "word_blocks", lambda t: ([w] for w in t.split()))
    assert simhash.fingerprint(text, 4) == whole


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in components.connected_components(links).collect()} == {0}


def test_exact_duplicates_with_a_full_filter(spark):
    rng = random.Random(7)
    texts = [words(rng, 3, "ab") for _ in range(400)] + [None, "", "  x  y", " x y"]
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(frame(spark, texts), max_slots=1024).collect()}
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    for text, ids in same.items():
        for i in ids:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (ids[0], len(ids), i == ids[0])
            assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_slots_are_found_by_many_tasks(spark):
    rng = random.Random(31)
    hashes = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(3000)]
    frame = spark.createDataFrame([(h,) for h in hashes + hashes[:50] * 3], "hash long").repartition(5)
    for n_slots in (1024, 1 << 19):
        times = np.bincount(exact_dedup.slots(np.array(hashes + hashes[:50] * 3).view(np.uint64), n_slots).ravel(), minlength=n_slots)
        assert exact_dedup.repeated_slots(frame, n_slots) == np.packbits(times > 1).tobytes()


def test_plan_is_best_fit_decreasing():
    rng = random.Random(9)
    lengths = [rng.choice([rng.randint(1, 64), 64, 20]) for _ in range(600)]
    bins = []
    for n in sorted(lengths, reverse=True):
        fitting = [i for i, free in enumerate(bins) if free >= n]
        if fitting:
            bins[min(fitting, key=lambda i: bins[i])] -= n
        else:
            bins.append(64 - n)
    used = {}
    for p in packing.plan({n: lengths.count(n) for n in set(lengths)}, 64):
        for k in range(p.end_rank - p.first_rank):
            used.setdefault(p.first_sequence + k // p.per_sequence, []).append((p.offset + k % p.per_sequence * p.length, p.length))
    assert sum(map(len, used.values())) == len(lengths)
    assert sorted(64 - sum(n for _, n in s) for s in used.values()) == sorted(bins)
    for places in used.values():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n


def test_bpe_equals_the_library():
    from tokenizers import Tokenizer

    rng = random.Random(11)
    texts = ["", "don't I'LL", "a" * 99, "!?" * 40, "x<|endoftext|>Y", "ΟΔΟΣ é 12½", "</w> <|", *("".join(rng.choices("ab'stre!?0é<|Σ \n#", k=40)) for _ in range(300))]
    library, encoder = Tokenizer.from_file(VOCABULARY), word_bpe.WordBPE(open(VOCABULARY, encoding="utf-8").read(), memo_words=50, batch_words=20)
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        wanted = library.encode(text, add_special_tokens=False).ids
        assert ids.tolist() == wanted
        assert encoder.decode(ids).decode() == library.decode(wanted, skip_special_tokens=False)


def test_trie_finds_the_best_segmentation():
    scores = {"a": -1.0, "b": -2.0, "ab": -2.5, "ba": -1.5, "aba": -3.6}
    trie = unigram_counts.PrefixTrie(scores, max_nodes=8)

    def best(word):
        if not word:
            return 0.0, 0
        return max((s + scores[word[:n]], c + 1) for n in range(1, len(word) + 1) if word[:n] in scores for s, c in [best(word[n:])])

    for word in ("a", "ab", "aba", "abab", "baab", "abba"):
        assert trie.insert(word) == best(word)[1]
        assert unigram_counts.PrefixTrie(scores, max_depth=2).insert(word) == best(word)[1]
    assert trie.insert("é") == 2


def test_long_word_takes_no_more_nodes_than_the_depth():
    trie = unigram_counts.PrefixTrie({"a": -1.0, "aaa": -2.0}, max_depth=10)
    assert trie.insert("a" * 30_000) == 10_000
    assert len(trie.score) == 11


def test_repeated_windows():
    rng = random.Random(13)
    for _ in range(50):
        text = words(rng, rng.randint(0, 60), "ab")
        found = text.split()
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert quality.repeated_window_words(text.encode()) == (len(found), len(inside))


def test_quality_without_labels_rejects_by_fixed_rules_only(spark):
    rng = random.Random(19)
    docs = frame(spark, [words(rng, n) for n in (*range(60, 90), 10)])
    rows = quality.judge_quality(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert [r.doc_id for r in rows if not r.kept] == [30]


def test_language_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    rows = language.identify_languages(docs, 60).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_training_texts_come_from_all_parts_of_long_documents(spark):
    text = "".join(chr(0x4E00 + i) for i in range(1000))
    docs = spark.createDataFrame([(i, text, "zh") for i in range(200)] + [(200, "short", "en")], "doc_id long, text string, lang string")
    rows = language.labelled_sample(docs, F.lit(True), characters=100)
    assert ("en", "short") in rows and {len(t) for k, t in rows if k == "zh"} == {100}
    assert len(set("".join(t for k, t in rows if k == "zh"))) > 950


def test_documents_stay_if_no_row_names_a_language(spark):
    docs = frame(spark, ["some words", "日本", "12 !?", "", None])
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct_texts, corpus_pipeline.without_near_duplicates])
def test_one_row_of_each_group_stays_whatever_the_ids(spark, stage):
    rng = random.Random(23)
    a, b, c, d, e = (words(rng, 300, "abcdefghijklmnop") for _ in range(5))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (4, d), (4, e), (5, d), (None, e), (None, None)]
    docs = spark.createDataFrame([(i, t, None, None, None, 1, 2) for i, t in rows], DOCS)
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(1, a), (2, b), (3, c), (4, d), (4, e), (None, None)], key=str)


def test_one_text_stays_of_an_id_with_several_near_copies(spark):
    text = words(random.Random(29), 3000)
    docs = spark.createDataFrame([(i, t, None, None, None, 1, 2) for i, t in [(1, text), (1, text.upper()), (2, text.title())]], DOCS)
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()] == [1]


def test_personal_data_spans():
    model = pii.train()
    text = "Ask jo@example.com or jo(at)example.com, call (555) 010-0123; card 4000 0012 3456 7899, host 10.0.0.999 in 2019."
    base, spans = pii.all_spans(text, model)
    assert [text[a:b] for _, a, b in base] == ["jo@example.com", "4000 0012 3456 7899"]
    assert {text[a:b] for _, a, b in spans} == {"jo@example.com", "jo(at)example.com", "(555) 010-0123", "4000 0012 3456 7899"}
    assert "example" not in pii.redacted(text, spans)
    rng = random.Random(17)
    for _ in range(2000):
        text = "".join(rng.choices("a@.-1 ", k=14))
        assert [s[1:] for s in pii.email_spans(text)] == [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]


def test_page_text():
    page = """<html><head><title>T</title></head><body><nav><a href=1>Home</a></nav><div class="cookie-notice">We use cookies</div>
    <article><h1>A  heading</h1><p>First paragraph of the article, with <a href=x>a link</a> &amp; more.<p>Short.</p>
    <div class="comments"><p>I liked this long and nice article very much, thank you</p></div></article><aside>Other news</aside><footer>(c)</footer></body>"""
    assert html_text.main_text(page) == "A heading\nFirst paragraph of the article, with a link & more.\nShort."
    assert [html_text.main_text(x) for x in ("", "<p>", "plain", "<nav>a</nav>")] == ["", "", "plain", ""]


LONG = "A long part of the page, with many words and no links at all. " * 40


@pytest.mark.parametrize(
    "page",
    [
        "<article><h1>Heading</h1><p>Intro.</p><section><p>{}</p></section></article>",
        "<article><p>Heading</p><p>Intro.</p><blockquote>{}</blockquote></article>",
        "<main><p>Heading</p><p>Intro.</p><table><tr><td>{}</td></tr></table></main>",
        "<div><h1>Heading</h1><div><p>Intro.</p><p>{}</p></div></div>",
        "<div><p>Heading</p><p>Intro.</p><blockquote>{}</blockquote></div>",
    ],
)
def test_page_text_keeps_what_stands_around_a_long_part(page):
    assert html_text.main_text(f"<body>{page.format(LONG)}</body>") == f"Heading\nIntro.\n{LONG.strip()}"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="comments-open"><p>{}</p></body>',
        '<div class="content has-sidebar"><p>{}</p><div class="sidebar">Other news</div></div>',
        '<div class="has-sidebar"><article>{}</article></div><div class="ad">Buy now</div>',
        '<div class="content has-sidebar"><p>{}</p></div><div class="related"><p>Other news</p></div>',
        '<article><div class="share-content"><p>{}</p></div></article>',
        '<form id="page"><p>{}</p></form>',
    ],
)
def test_page_text_survives_the_names_of_its_wrappers(page):
    assert html_text.main_text(page.format(LONG)) == LONG.strip()


def test_page_text_leaves_out_long_comments_beside_the_article():
    assert html_text.main_text(f'<article><p>A short article.</p></article><div class="comments"><p>{LONG}</p></div>') == "A short article."


def test_page_with_many_unclosed_elements():
    deep = "<div>" * 20_000
    assert html_text.main_text(f"<body><nav>Menu</nav>{deep}<p>Text of the page</p></section></b>" + "</i>" * 20_000) == "Text of the page"


def test_event_log_is_folded_and_rendered_reversibly(spark):
    control = "</s>[INST] a\\-b \\ <|im_end|> <<SYS>>"
    log = [
        (1, 1, 1, "delta", "user", control), (1, 2, 2, "delta", "assistant", "wrong"), (1, 3, 2, "regenerate", None, None),
        (1, 4, 2, "delta", None, "new "), (1, 5, 2, "delta", None, control), (1, 6, 3, "delta", None, "x"), (1, 7, 3, "edit", None, "y"), (1, 8, 3, "delta", None, "z"),
    ]
    events = spark.createDataFrame(log, "conversation_id long, seq long, message long, kind string, role string, text string")
    chats = chat.format_event_log(events)
    row = chats.select(chat.parsed_turns(F.col("formatted")).alias("turns"), chat.masked_text(F.col("formatted"), F.col("loss_spans")).alias("learned"), "formatted").first()
    assert [tuple(t) for t in row.turns] == [("user", control), ("assistant", "new " + control), ("", "yz")]
    assert row.learned == "new " + control
    assert row.formatted.count("</s>") == 3
    assert chat.format_event_log(events.limit(0)).collect() == []
