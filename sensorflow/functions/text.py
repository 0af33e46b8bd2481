"""Text helpers for message bytes and log lines.

All helpers return Spark Column expressions, so they run inside whole-stage
code generation on the executors and work on batch and streaming input alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes written in front of audit and log lines, as the original jobs log them.
RECEIVED_PREFIX = "Deserializer - Received - "
LOG_PREFIX = "LOG: "

# Separator between the fields of a result line; nothing is escaped.
FIELD_SEPARATOR = " ; "


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8 text.

    Each maximal invalid byte sequence becomes one U+FFFD; valid text is kept
    byte for byte. NULL bytes (a tombstone) stay NULL and empty bytes give the
    empty string.
    """
    return F.make_valid_utf8(value.cast("string"))


def java_null_text(text: Column) -> Column:
    """Render a string the way Java string concatenation does: NULL as ``null``."""
    return F.coalesce(text, F.lit("null"))


def prefixed(prefix: str, text: Column) -> Column:
    """A log line: ``prefix`` followed by ``text``, with NULL printed as ``null``."""
    return F.concat(F.lit(prefix), java_null_text(text))


def strip_line_ending(line: Column, first_line: Column) -> Column:
    """Remove one trailing carriage return and, on the first line, one leading BOM."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.when(first_line, F.regexp_replace(no_cr, r"\A\x{FEFF}", "")).otherwise(no_cr)
