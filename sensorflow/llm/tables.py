"""Intermediate tables in the cluster's shared folder, and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet to a new shared folder and read back.

    Later steps then start from files every executor can read, so a lost executor costs a
    few tasks and not the whole lineage.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_remainder(key: str, divisor: int) -> Column:
    """crc32 of the key's text modulo divisor; a null key counts as the empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % divisor


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows of df at most, the same ones each time: those whose key hashes low."""
    total = df.count()
    if total <= rows:
        return df
    share = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
    return df.where(share < int(rows / total * (1 << 30)))


def bounded_bytes(df: DataFrame, text: str, most: int) -> DataFrame:
    """df, or as many of its rows as hold about `most` bytes of text, picked by the text's hash.

    A text longer than a tenth of `most` doesn't count if there is too much text.
    """
    size = F.octet_length(text)
    if (df.agg(F.sum(size)).first()[0] or 0) <= most:
        return df
    short = df.where(size <= most // 10)
    total = short.agg(F.sum(size)).first()[0] or 1
    return short.where(F.pmod(F.xxhash64(F.lit("bytes"), text), F.lit(1 << 30)) < int(min(1.0, most / total) * (1 << 30)))


def sample_of_each(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About `rows` rows at most of each value of `group`, picked as in bounded_sample; none of null."""
    totals = df.groupBy(group).agg(F.count("*").alias("_total"))
    share = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30))
    return df.join(F.broadcast(totals), group).where(share < F.lit(float(rows << 30)) / F.col("_total")).drop("_total")
