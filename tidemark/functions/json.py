"""Strict reading of JSON objects.

Spark's own parsers accept text after the object, or reject repeated names, so
values are parsed by Python's reader in Arrow batches.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _not_json(word: str):
    raise ValueError(word)


def object_fields(text: str | None, strings: Sequence[str], integers: Sequence[str] = ()) -> tuple | None:
    """The named fields of the JSON object that ``text`` consists of, or None.

    ``strings`` must be strings and ``integers`` whole 64-bit numbers written
    without fraction or exponent; each may be null or missing.
    """
    try:
        found = json.loads(text, parse_constant=_not_json, parse_int=lambda digits: int(digits) if len(digits) < 21 else 0.5)
    except (TypeError, ValueError, RecursionError):
        return None
    if not isinstance(found, dict):
        return None
    words, numbers = [found.get(n) for n in strings], [found.get(n) for n in integers]
    if not all(w is None or isinstance(w, str) for w in words):
        return None
    if not all(n is None or type(n) is int and -2**63 <= n < 2**63 for n in numbers):
        return None
    return *(w if w is None else w.encode("utf-8", "replace").decode() for w in words), *numbers


def parse_object(text: str | Column, strings: Sequence[str], integers: Sequence[str] = ()) -> Column:
    """:func:`object_fields` as a struct column, with ``good`` telling whether ``text`` meets the rules."""
    names = [*strings, *integers]
    fields = [T.StructField("good", T.BooleanType())] + [
        T.StructField(n, T.LongType() if n in integers else T.StringType()) for n in names]

    def parse(values: pd.Series) -> pd.DataFrame:
        rows = [object_fields(v, strings, integers) for v in values]
        out = {"good": [r is not None for r in rows]}
        for i, name in enumerate(names):
            out[name] = pd.Series([r and r[i] for r in rows], dtype="Int64" if name in integers else object)
        return pd.DataFrame(out)

    return F.pandas_udf(parse, T.StructType(fields))(F.col(text) if isinstance(text, str) else text)
