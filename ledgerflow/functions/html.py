"""HTML escaping and interpolation of column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def escape_html(col: Column) -> Column:
    """Escapes & < > " ' so that no field value can add markup; null gives ''."""
    c = F.coalesce(col.cast("string"), F.lit(""))
    c = F.replace(c, F.lit("&"), F.lit("&amp;"))
    c = F.replace(c, F.lit("<"), F.lit("&lt;"))
    c = F.replace(c, F.lit(">"), F.lit("&gt;"))
    c = F.replace(c, F.lit('"'), F.lit("&quot;"))
    return F.replace(c, F.lit("'"), F.lit("&#39;"))


def iso_date(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd")


def money_text(col: Column) -> Column:
    """Money with thousands separators and two decimals, e.g. 1,234,567.00."""
    return F.format_number(col, 2)
