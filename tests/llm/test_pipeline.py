"""The corpus pipeline from documents to packed sequences. All texts are made up."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the and of house water with other people under street green every".split(), "de": "der und ein haus wasser mit andere leute unter strasse gruen jeder".split()}


def prose(rng, lang, n=80):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(9)
    texts = [(prose(rng, lang), lang) for lang in ("en", "de") for _ in range(60)]
    texts.append((texts[0][0].replace(" ", "\n"), "en"))  # an exact copy but for white space
    texts.append((texts[1][0].upper(), None))  # a near copy
    texts.append(("--- 12 ---", None))  # no letter
    texts.append((prose(rng, "en") + " write to ann@example.org or call", None))
    texts += [(None, None), ("", None)]
    return [(i, t, lang, "made up", len(t or "")) for i, (t, lang) in enumerate(texts)]


def test_all_stages_in_a_row(spark, documents, tmp_path):
    spark.createDataFrame(documents, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(120)) | {123}
    sequences = {}
    for r in packed:
        sequences[r.sequence_id] = sequences.get(r.sequence_id, 0) + r.length
    assert max(sequences.values()) <= 2048


def test_stages_keep_the_columns_and_take_empty_tables(spark, documents):
    docs = spark.createDataFrame(documents, DOCS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs.limit(0), "")
        assert found.columns == docs.columns and found.collect() == [], name


def test_personal_data_is_replaced_and_counted_anew(spark, documents):
    docs = spark.createDataFrame(documents, DOCS)
    found = {r.doc_id: r for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    row = found[123]
    assert "write to [email] or call" in row.text and row.n_chars == len(row.text)
    assert all(found[i].text == text for i, text, *_ in documents if i != 123)
    assert found[124].text is None


def test_languages_are_learned_from_labelled_rows(spark, documents):
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(documents, DOCS), "")
    assert {r.doc_id for r in kept.collect()} == {i for i, text, *_ in documents if any(c.isalpha() for c in text or "")}
