"""From raw documents to token ids, in stages that each read what the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns rows with the columns of
``docs``; the last one adds their token ids. ``run`` writes each result as a table in the
cluster's shared folder and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.decontamination import find_benchmark
from sessionflow.llm.exact_dedup import group_texts, index_texts, text_digests
from sessionflow.llm.language import identify, learn_profiles
from sessionflow.llm.near_duplicates import near_duplicates
from sessionflow.llm.sentence_pieces import encode
from sessionflow.sources.tables import read_table, work_dir


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language, known or not: those whose text has no letters go."""
    found = identify(docs.select(F.struct("*").alias("row"), "text"), learn_profiles(docs), keep=["row"])
    return found.filter("has_letters").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of all with the same text: the one with the largest id."""
    digests = text_digests(docs)
    kept = group_texts(digests, index_texts(digests)).filter("kept").select("doc_id", "digest")
    rows = docs.select(F.struct("*").alias("row"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    same = rows["row.doc_id"].eqNullSafe(kept["doc_id"]) & (rows["digest"] == kept["digest"])
    rows = rows.join(kept, same, "left_semi")
    if not digests.groupBy("doc_id", "digest").count().filter("count > 1").isEmpty():
        # The join can't tell apart rows with both the same id and the same text.
        rows = rows.withColumn("id", F.col("row.doc_id")).dropDuplicates(["id", "digest"])
    return rows.select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    others = near_duplicates(docs).filter("not first")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = rows["row.doc_id"].eqNullSafe(others["doc_id"]) & (rows["text_hash"] == others["text_hash"])
    return rows.join(others, same, "left_anti").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    found = find_benchmark(docs.select(F.struct("*").alias("row"), "text"), read_table(spark, data_dir, "benchmark"), keep=["row"])
    return found.filter("n_hit = 0").select("row.*")


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the token ids of their texts."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", with_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
