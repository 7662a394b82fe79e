"""Matching keys for business codes, invoice numbers and tax codes.

Stored codes carry stray lower case and trailing blanks, so two codes are the
same when they are equal after removing trailing blanks and ignoring case.
Leading blanks are significant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_key(col: Column | str) -> Column:
    """Comparison key of a code or number: trailing blanks removed, upper case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def tax_key(col: Column | str) -> Column:
    """Tax code key; null when the code is null."""
    return code_key(col)


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == F.lit(""))


def same_company(a: Column, b: Column) -> Column:
    """Both tax codes are present and equal as keys; a null on either side is never equal."""
    return F.coalesce(code_key(a) == code_key(b), F.lit(False))
