"""From raw documents to training tokens, in stages that each write their result.

Known languages only, one document of each group of near-duplicates, no benchmark text, no
secrets, and SentencePiece ids at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.contamination import decontaminate
from sensorflow.llm.language import UNDETERMINED, identify_language, language_prototypes
from sensorflow.llm.near_duplicates import near_duplicates
from sensorflow.llm.pieces import encode_pieces
from sensorflow.llm.secret_scan import find_secrets, redacted
from sensorflow.llm.tables import written
from sensorflow.llm.token_files import default_tokenizer


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language; fill in the language where it is not known yet.

    If it is known of no document, there is nothing to compare texts with. Then all that have
    letters stay, and their language stays null.
    """
    prototypes = language_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, prototypes, docs.columns).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares most five-word shingles.

    Of rows that repeat an id, one stays. Documents without an id stay.
    """
    kept = near_duplicates(docs).where("kept").select("doc_id")
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return decontaminate(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in the place of every secret; the documents stay."""
    clean = find_secrets(docs, docs.columns).withColumn("text", redacted(F.col("text"), F.col("secrets")))
    length = F.when(F.size("secrets") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The piece ids of each document, with its language and source."""
    return encode_pieces(docs, default_tokenizer("piece_bpe_32k.model"), ["doc_id", "lang", "source"])


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_benchmarks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each starts from the files that the one before wrote."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
