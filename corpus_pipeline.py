"""Raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and its result is written
as Parquet before the next one reads it, so a lost executor never costs more than
one stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timeledger.llm import exact_dedup, language, packing, pii, simhash
from timeledger.llm.checkpoints import checkpointed
from timeledger.llm.queries import table, tokenizer


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language; those without letters go.

    The model learns from the rows that have a ``lang``. If none has, no language can
    be told, and every document with a letter stays.
    """
    model = language.train(language.labelled_sample(docs, F.lit(True)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return language.with_language(docs, model, docs.columns).where(F.col("lang_pred") != language.UNDETERMINED).select(*docs.columns)


def one_of_each_group(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """The row with the smallest ``doc_id`` of each group, and all rows that are in none.

    ``grouped`` has ``doc_id``, ``text_sha256``, ``group`` and the group's ``first_id``
    for rows of ``docs``. Rows are told apart by id and text, as an id may come with
    several texts. Where an id is first in its group with more than one row, one of
    them stays.
    """
    grouped = checkpointed(grouped)
    is_first = F.col("doc_id").eqNullSafe(F.col("first_id"))
    first = grouped.where(is_first)
    several = checkpointed(first.groupBy("group").agg(F.count("*").alias("rows"), F.min("text_sha256").alias("text_sha256"), F.first("first_id").alias("doc_id")).where("rows > 1"))
    rows = docs.withColumn("text_sha256", exact_dedup.text_digest(F.col("text")))

    def joined(keys: DataFrame, how: str) -> DataFrame:
        keys = keys.select(F.col("doc_id").alias("key_id"), F.col("text_sha256").alias("key_sha256"))
        return rows.join(keys, F.col("doc_id").eqNullSafe(F.col("key_id")) & (F.col("text_sha256") == F.col("key_sha256")), how)

    others = grouped.where(~is_first)
    if several.isEmpty():
        return joined(others, "left_anti").select(*docs.columns)
    alone = joined(others.union(first.join(several.select("group"), "group", "left_semi").select(*grouped.columns)), "left_anti")
    return alone.union(joined(several, "left_semi").dropDuplicates(["doc_id", "text_sha256"])).select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with equal texts."""
    copies = exact_dedup.exact_duplicates(docs).where("group_size > 1")
    return one_of_each_group(docs, copies.select("doc_id", "text_sha256", F.col("text_sha256").alias("group"), F.col("keep_id").alias("first_id")))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = docs.select("doc_id", "text", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))
    groups = simhash.near_groups(rows, shingle_words=4, max_bits=4, keep=("text_sha256",))
    return one_of_each_group(docs, groups.select("doc_id", "text_sha256", F.col("component").alias("group"), F.col("component_id").alias("first_id")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` counted anew."""
    return pii.redact_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer("word_bpe_49k.json"), capacity=2048)


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    root = (spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/corpus-{uuid4().hex}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
