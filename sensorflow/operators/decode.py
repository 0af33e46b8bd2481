"""Turn topic record bytes into payload text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.functions.text import decode_utf8


def decode_payload(records: DataFrame, value_col: str = "value", out_col: str = "payload") -> DataFrame:
    """Add ``payload``, the value bytes decoded as UTF-8, and drop the key and value bytes.

    Invalid byte sequences become U+FFFD; a tombstone gives NULL.
    """
    drop = [c for c in ("key", value_col) if c in records.columns and c != out_col]
    return records.withColumn(out_col, decode_utf8(records[value_col])).drop(*drop)
