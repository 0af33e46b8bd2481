"""Corpus jobs: each a function of (spark, tables_dir) that returns a DataFrame.

tables_dir holds the tables as <name>.parquet: documents (doc_id, text, lang, source,
n_chars), benchmark (item_id, text), labels (doc_id, quality, toxic), embeddings (vec_id,
embedding) and pages (page_id, url, html). Every job works on the whole text of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.contamination import benchmark_matches, hit_words, is_contaminated
from sensorflow.llm.language import identify_language, language_prototypes
from sensorflow.llm.main_text import main_text
from sensorflow.llm.near_duplicates import near_duplicates
from sensorflow.llm.pieces import encode_pieces
from sensorflow.llm.quality import UNDECIDED, TooFewTexts, fit_quality, score_quality
from sensorflow.llm.secret_scan import find_secrets
from sensorflow.llm.sharding import assign_shards
from sensorflow.llm.tables import bounded_sample, key_remainder
from sensorflow.llm.token_files import default_tokenizer, read_token_files, write_token_files
from sensorflow.llm.top_k import nearest
from sensorflow.llm.toxicity import fit_toxicity, score_toxicity
from sensorflow.session import fresh_dir

BASE_KINDS = ("assign", "access", "hex")
END_ID = 2
SHARD_BYTES = 64 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets per document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents"), ["doc_id"])
    counts = [count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the corpus as token files and read each document's place, length and checksum back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), path, tokenizer_file or default_tokenizer("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents whose language is known."""
    docs = table(spark, tables_dir, "documents").withColumn("held_out", key_remainder("doc_id", 5) == 0)
    prototypes = language_prototypes(docs.where("not held_out"))
    return identify_language(docs, prototypes, ["doc_id", "held_out"])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs, benchmark = table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")
    found = benchmark_matches(docs, benchmark, ["doc_id"]).select("doc_id", "n_words", hit_words(F.col("matches")).alias("n_hit"), "items")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def document_shards(spark: SparkSession, tables_dir: str, limit: int = SHARD_BYTES) -> DataFrame:
    """The shard of each document, none with more than `limit` bytes of text."""
    return assign_shards(table(spark, tables_dir, "documents"), limit, ["doc_id"])


def document_pieces(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Each document's SentencePiece ids, with checks against the original library and of decoding."""
    return encode_pieces(table(spark, tables_dir, "documents"), model_file or default_tokenizer("piece_bpe_32k.model"), ["doc_id"])


def labelled_texts(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """The texts of max_rows labelled documents at most, picked by the hash of their id."""
    return docs.join(F.broadcast(bounded_sample(labels, "doc_id", max_rows)), "doc_id")


def document_toxicity(spark: SparkSession, tables_dir: str, max_rows: int = 1500) -> DataFrame:
    """Each document's toxicity, learned from max_rows toxic and as many other documents at most.

    A fifth of the documents, picked by a checksum of their id, is held out of the learning.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    known = table(spark, tables_dir, "labels").where(key_remainder("doc_id", 5) != 0)
    samples = [labelled_texts(docs, known.where(F.col("toxic") == value), max_rows) for value in (0, 1)]
    scored = score_toxicity(docs, fit_toxicity(samples[0].union(samples[1]), max_rows=max_rows), ["doc_id"])
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score", predicted, "spans")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, directly or in steps."""
    return near_duplicates(table(spark, tables_dir, "documents"), words=4)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def document_quality(spark: SparkSession, tables_dir: str, max_rows: int = 10_000) -> DataFrame:
    """Each document's quality, learned from documents known to be good and the rest of the corpus.

    A quarter of the documents, picked by a checksum of their id, is held out of the learning.
    With fewer than two documents of either kind to learn from, every score is 0.5.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    good = table(spark, tables_dir, "labels").where(F.col("quality") == 1).select("doc_id")
    learned = key_remainder("doc_id", 4) != 2
    mixed = docs.where(learned).join(good, "doc_id", "left_anti")
    try:
        model = fit_quality(labelled_texts(docs, good.where(learned), max_rows), mixed, max_rows=max_rows)
        scored = score_quality(docs, model, ["doc_id"])
    except TooFewTexts:
        scored = docs.withColumn("score", F.lit(UNDECIDED))
    return scored.select("doc_id", (~learned).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page, and its length in characters."""
    found = main_text(table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
