"""Text cleanup as Spark column expressions.

Model replies and page texts are stripped the way Python's ``str.strip()``
strips: every character that Unicode classes as white space, including tab,
newline, U+00A0 and U+3000.  Spark's ``trim`` removes only the ASCII space, so
the set is spelled out and handed to ``btrim``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import pandas_udf
from pyspark.sql.types import StringType

# Every code point for which Python's str.isspace() is true (29 characters).
WHITESPACE = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())

WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04X}}}" for c in WHITESPACE) + "]"
_UPPER_LATIN = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER_LATIN = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: Column | str) -> Column:
    """True when the value is empty or only white space; null for null."""
    return strip_text(c) == F.lit("")


def collapse_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode white space by one ASCII space."""
    return F.regexp_replace(_col(c), WHITESPACE_CLASS + "+", " ")


def first_token(c: Column | str) -> Column:
    """The first white-space-separated token of the stripped value ('' if none)."""
    parts = F.split(strip_text(c), WHITESPACE_CLASS + "+")
    return F.coalesce(F.element_at(parts, 1), F.lit(""))


def preview(c: Column | str, n: int) -> Column:
    """The first ``n`` code points, for progress and failure reports."""
    return F.substring(_col(c), 1, n)


def lower_latin(c: Column | str) -> Column:
    """Lower-case the Latin letters A-Z only; Hangul and others unchanged."""
    return F.translate(_col(c), _UPPER_LATIN, _LOWER_LATIN)


def _nfc(s: pd.Series) -> pd.Series:
    return s.str.normalize("NFC")


# Unicode NFC composition (Spark has no built-in normaliser).  Declared
# non-deterministic only so that the optimizer never copies the Python call
# into a pushed-down filter, which would run it twice per row.
nfc = pandas_udf(_nfc, StringType()).asNondeterministic()


def normalize_question(c: Column | str) -> Column:
    """NFC, stripped, inner white-space runs collapsed to one space.

    Null stays null; an all-blank question becomes ''.
    """
    return collapse_whitespace(strip_text(nfc(_col(c))))


def question_key(c: Column | str) -> Column:
    """The normal form used to match repeated questions: Latin case ignored."""
    return lower_latin(normalize_question(c))


def join_nonblank(items: Column | str, sep: str = ", ") -> Column:
    """Strip each item, drop blank ones, join the rest in order ('' if none)."""
    stripped = F.transform(_col(items), lambda x: strip_text(x))
    kept = F.filter(stripped, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.coalesce(F.array_join(kept, sep), F.lit(""))
