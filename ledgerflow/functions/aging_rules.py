"""Balance, day count and aging bucket of an invoice at a date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.model import MONEY


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def remaining(total: Column, paid: Column) -> Column:
    """Amount still owed; negative when the invoice is overpaid."""
    return (total - F.coalesce(paid, F.lit(0).cast(MONEY))).cast(MONEY)


def days_past_due(due_date: Column, today: Column) -> Column:
    return F.datediff(today, due_date)


def overdue_days(remaining_amount: Column, due_date: Column, today: Column) -> Column:
    """0 when settled or not yet due, otherwise the number of days since the due date."""
    n = days_past_due(due_date, today)
    return F.when((remaining_amount <= 0) | (n <= 0), F.lit(0)).otherwise(n).cast("int")


def aging_bucket(remaining_amount: Column, due_date: Column, today: Column) -> Column:
    """Six-way classification; the first matching line wins."""
    n = days_past_due(due_date, today)
    return (
        F.when(remaining_amount <= 0, F.lit("Paid"))
        .when(n <= 0, F.lit("Current"))
        .when(n <= 30, F.lit("1-30 Days"))
        .when(n <= 60, F.lit("31-60 Days"))
        .when(n <= 90, F.lit("61-90 Days"))
        .otherwise(F.lit("90+ Days"))
    )


def clock_compat_due_today(remaining_amount: Column, due_date: Column, now: Column) -> Column:
    """The stored views compare a clock time with a date: after midnight of the due
    date an open invoice is neither current nor counted as late, and lands in the
    oldest bucket with 0 days."""
    return (
        (remaining_amount > 0)
        & (due_date == F.to_date(now))
        & (now > F.to_timestamp_ntz(F.to_date(now)))
    )
