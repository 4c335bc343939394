"""Token counts of texts from a table of counts by content and tokenizer version.

A text is encoded only if neither this run nor an earlier one has counted the same text
with the same tokenizer file. New counts are appended to the table.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.texts import add_columns
from sessionflow.llm.tokenizing import text_encoder
from sessionflow.sources.tables import read_table, work_dir

COUNTS = "digest binary, tokenizer string, n_tokens long"
CONTEXT_TOKENS = 1024


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """The table of counts at ``path``; empty if there is none yet."""
    try:
        return spark.read.schema(COUNTS).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)


def count_tokens(documents: DataFrame, tokenizer_file: str, counts_path: str, keep: list[str] | None = None) -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of their texts; null counts as empty.

    Columns of ``documents`` with these names are replaced. ``counts_path`` is the table of
    counts, which all executors reach; it is made on first use.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, "rb") as file:
        definition = file.read()
    version = hashlib.sha256(definition).hexdigest()
    shipped = spark.sparkContext.broadcast(definition)

    def count(texts: pa.Array) -> list[pa.Array]:
        model = text_encoder(shipped.value)
        return [pa.array([len(ids) // model.dtype.itemsize for ids in model.encode(texts.to_pylist())], pa.int64())]

    def counted() -> DataFrame:
        own = read_counts(spark, counts_path).filter(F.col("tokenizer") == version)
        return own.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    new = documents.select(digest.alias("digest"), text.alias("text")).join(counted(), "digest", "left_anti")
    new = new.groupBy("digest").agg(F.any_value("text").alias("text"))
    add_columns(new, count, "n_tokens long", ["digest"]).select(
        "digest", F.lit(version).alias("tokenizer"), "n_tokens"
    ).write.mode("append").parquet(counts_path)
    keep = [c for c in (documents.columns if keep is None else keep) if c.lower() not in ("n_bytes", "n_tokens")]
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("digest")
    )
    return rows.join(counted(), "digest").select("row.*", "n_bytes", "n_tokens")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, counts_path: str | None = None
) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds the context length.

    Name a lasting ``counts_path`` to encode only texts that no earlier run has counted there.
    """
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file, counts_path or work_dir(spark, "token-counts"), keep=["doc_id"]
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
