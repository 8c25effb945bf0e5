"""Text handling for record keys and values.

Keys and values travel as raw bytes.  Decoding follows the Kafka string
deserializer: UTF-8, with every maximal ill-formed subpart replaced by one
U+FFFD, so bytes ``61 FF`` decode to ``'a\\ufffd'``.  Spark's
``make_valid_utf8`` implements exactly that replacement, so decoding stays in
the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The Unicode White_Space property: tab, line feed, vertical tab, form feed,
#: carriage return, space, next line, no-break space, ogham space mark,
#: en quad through hair space (U+2000..U+200A), line separator, paragraph
#: separator, narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: str | Column) -> Column:
    """Bytes to text, repairing ill-formed UTF-8; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c: str | Column) -> Column:
    """True when the bytes are well-formed UTF-8; null for null input."""
    return F.is_valid_utf8(_col(c).cast("string"))


def byte_length(c: str | Column) -> Column:
    """Length in bytes, with null counting 0."""
    return F.coalesce(F.octet_length(_col(c)), F.lit(0)).cast("long")


def encode_utf8(c: str | Column) -> Column:
    """Text to UTF-8 bytes; null stays null."""
    return F.encode(_col(c), "UTF-8")


def record_line(offset: str | Column, key: str | Column, value: str | Column) -> Column:
    """``offset = O, key = K, value = V`` with nulls printed as ``null``."""
    return F.format_string("offset = %d, key = %s, value = %s", _col(offset),
                           F.coalesce(_col(key), F.lit("null")), F.coalesce(_col(value), F.lit("null")))


def fold_text(text: str | None) -> str | None:
    """NFC normalisation, then trimming of Unicode white space, then full lower-casing."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip(WHITE_SPACE).lower()


def fold_value(c: str | Column) -> Column:
    """:func:`fold_text` as a vectorised pandas UDF over Arrow batches of strings.

    The function is built here, not at module level, so Spark ships it to the
    Python workers by value and they need no copy of this package installed.
    """
    white = WHITE_SPACE

    def fold(values: pd.Series) -> pd.Series:
        import unicodedata as ud
        return values.map(lambda t: ud.normalize("NFC", t).strip(white).lower(), na_action="ignore")

    return F.pandas_udf(fold, T.StringType())(_col(c))
