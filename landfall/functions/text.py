"""Byte-to-text expressions.

Keys, payloads and header values arrive as bytes.  Text columns use standard
lossy UTF-8 decoding: every maximal invalid byte sequence becomes U+FFFD,
NULL stays NULL and empty stays empty.  Binary columns keep the bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT = "�"


def raw_text(col: Column) -> Column:
    """The bytes reinterpreted as a string, without validation."""
    return col.cast("string")


def lossy_text(col: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def valid_utf8(col: Column) -> Column:
    """True when the bytes are valid UTF-8 (RFC 3629); NULL for NULL."""
    return F.is_valid_utf8(col.cast("string"))


def _replacement_chars(text: Column) -> Column:
    # U+FFFD is three bytes in UTF-8, and the search is done on bytes.
    removed = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(REPLACEMENT), F.lit("")))
    return (removed / 3).cast("long")


def replacement_count(col: Column) -> Column:
    """How many U+FFFD characters lossy decoding inserts into these bytes.

    Encoded U+FFFD characters already present in valid parts of the input are
    not counted, since decoding keeps them rather than inserting them.
    """
    return _replacement_chars(lossy_text(col)) - _replacement_chars(raw_text(col))
