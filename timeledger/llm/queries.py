"""Ready-made jobs: each applies one operator to its whole table in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm import cover_tree, exact_dedup, html_text, language, packing, pii, quality, simhash, unigram_counts, vector_codes, word_bpe


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most 4 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), capacity=2048)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document, and whether it is fit for training."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, predicted from its text."""
    return language.identify_languages(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of every document."""
    return unigram_counts.count_tokens(table(spark, folder, "documents"), tokenizer("piece_bpe_32k.model"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and the one that stays of each."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return pii.find_personal_data(table(spark, folder, "documents"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return word_bpe.round_trip(table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector as a code of eight entries, with its error and that of its label."""
    vectors = table(spark, folder, "embeddings")
    codebooks = vector_codes.fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    coded = vector_codes.encode(vectors.select("vec_id", "label", "embedding"), codebooks)
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("entries", lambda e: F.lpad(F.hex(e), 2, "0")), ""))
    digest = F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", code.alias("code"), "error", "label_error", digest)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors that links of a cosine of at least 0.95 connect."""
    return cover_tree.similar_vectors(table(spark, folder, "embeddings"), cosine=0.95)
