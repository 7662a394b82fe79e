"""Aging of open balances.

``aging`` is the live view of an invoice side: every live invoice of a live
partner with its balance, days overdue and bucket at a date, counting payments
of any date (a payment dated in the future already reduces the balance).
``aging_as_of`` is the historical report: only invoices and payments dated up
to the report date take part.

Plan shape: live payments are shuffled once on ``invoice_id``; de-duplication of
re-sent payment rows and the per-invoice sum both run on that partitioning, so
the paid totals arrive at the invoice join already co-partitioned.  The partner
join is a plain equi-join that Spark broadcasts when the partner table is
measured small, and otherwise a sort-merge join whose hot partners adaptive
execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import (
    aging_bucket,
    clock_compat_due_today,
    date_lit,
    overdue_days,
    remaining,
)
from ledgerflow.functions.keys import code_key
from ledgerflow.model import AP, AR, MONEY, Ledger, Side
from ledgerflow.operators.lineage import lookup_side


def live(df: DataFrame) -> DataFrame:
    """Rows that are not soft-deleted."""
    return df.filter(~F.col("is_deleted"))


def unique_payments(payments: DataFrame) -> DataFrame:
    """Live payments with re-sent copies (equal payment_id) counted once."""
    return live(payments).dropDuplicates(["payment_id"])


def with_invoices(ledger: Ledger, side: Side, invoices: DataFrame) -> Ledger:
    """The ledger with only ``invoices`` on that side, and only their payments.

    The payments are cut down where they are read, before any shuffle.
    """
    ids = lookup_side(invoices.select("invoice_id"), materialize=False)
    payments = ledger.payments(side).join(ids, "invoice_id", "left_semi")
    return ledger.with_tables(**{side.invoices: invoices, side.payments: payments})


def of_partner(ledger: Ledger, side: Side, code: str) -> Ledger:
    """The ledger with only the invoices, and their payments, of the side's partner with a code."""
    partners = ledger.partners(side).filter(code_key(side.partner_code) == code_key(F.lit(code)))
    ids = lookup_side(partners.select(side.partner_id), materialize=False)
    return with_invoices(ledger, side, ledger.invoices(side).join(ids, side.partner_id, "left_semi"))


def paid_totals(payments: DataFrame, up_to: dt.date | None = None) -> DataFrame:
    """Sum of live payments per invoice, optionally only those dated up to a date.

    Copies of a payment share its ``payment_id`` and its ``invoice_id``, so
    partitioning by ``invoice_id`` lets both the de-duplication and the sum run
    after a single shuffle.
    """
    p = live(payments)
    if up_to is not None:
        p = p.filter(F.col("payment_date") <= date_lit(up_to))
    return (
        p.select("invoice_id", "payment_id", "amount_paid")
        .repartition("invoice_id")
        .dropDuplicates(["invoice_id", "payment_id"])
        .groupBy("invoice_id")
        .agg(F.sum("amount_paid").alias("paid_amount"))
    )


def invoice_balances(
    ledger: Ledger,
    side: Side,
    up_to: dt.date | None,
    invoice_cols: list[str],
    paid: DataFrame | None = None,
) -> DataFrame:
    """Live invoices of live partners with partner code and name, paid and remaining
    amounts.  ``paid`` (invoice_id, paid_amount) replaces the totals taken from the
    payment table, for callers that maintain them incrementally."""
    partners = live(ledger.partners(side)).select(
        side.partner_id,
        side.partner_code,
        F.col("company_name").alias(side.partner_name),
    )
    invoices = live(ledger.invoices(side))
    if up_to is not None:
        invoices = invoices.filter(F.col("invoice_date") <= date_lit(up_to))
    invoices = invoices.select(*invoice_cols)
    if paid is None:
        paid = paid_totals(ledger.payments(side), up_to)
    return (
        invoices.join(partners, side.partner_id, "inner")
        .join(paid, "invoice_id", "left")
        .withColumn("invoice_amount", F.col("total_amount"))
        .withColumn("paid_amount", F.coalesce(F.col("paid_amount"), F.lit(0)).cast(MONEY))
        .withColumn("remaining_amount", remaining(F.col("total_amount"), F.col("paid_amount")))
    )


def aging_columns(side: Side) -> list[str]:
    return [
        "invoice_id",
        "invoice_number",
        side.partner_id,
        side.partner_code,
        side.partner_name,
        "invoice_date",
        "due_date",
        "invoice_amount",
        "paid_amount",
        "remaining_amount",
        "overdue_days",
        "aging_bucket",
        "status",
        "is_deleted",
    ]


def _classify(df: DataFrame, today: Column) -> DataFrame:
    rem, due = F.col("remaining_amount"), F.col("due_date")
    return df.withColumn("overdue_days", overdue_days(rem, due, today)).withColumn(
        "aging_bucket", aging_bucket(rem, due, today)
    )


def aging(
    ledger: Ledger, side: Side, today: dt.date, paid: DataFrame | None = None
) -> DataFrame:
    """Live aging of one side at ``today``; payments of any date count."""
    cols = [
        "invoice_id",
        "invoice_number",
        side.partner_id,
        "invoice_date",
        "due_date",
        "total_amount",
        "status",
        "is_deleted",
    ]
    df = invoice_balances(ledger, side, None, cols, paid)
    return _classify(df, date_lit(today)).select(*aging_columns(side))


def aging_clock_compat(ledger: Ledger, side: Side, now: dt.datetime) -> DataFrame:
    """Live aging reproducing the stored views, which compare a clock time with the
    due date: an open invoice due today is put in '90+ Days' with 0 days once the
    clock is past midnight."""
    now_col = F.lit(now).cast("timestamp_ntz")
    base = aging(ledger, side, now.date())
    hit = clock_compat_due_today(F.col("remaining_amount"), F.col("due_date"), now_col)
    return base.withColumn(
        "overdue_days", F.when(hit, F.lit(0)).otherwise(F.col("overdue_days"))
    ).withColumn("aging_bucket", F.when(hit, F.lit("90+ Days")).otherwise(F.col("aging_bucket")))


def report_columns(side: Side) -> list[str]:
    return [
        "invoice_number",
        side.partner_code,
        side.partner_name,
        "invoice_date",
        "due_date",
        "invoice_amount",
        "paid_amount",
        "remaining_amount",
        "overdue_days",
        "aging_bucket",
    ]


def aging_as_of_rows(ledger: Ledger, side: Side, report_date: dt.date) -> DataFrame:
    """Unsorted rows of the historical report, keeping ids for further grouping."""
    cols = ["invoice_id", "invoice_number", side.partner_id, "invoice_date", "due_date", "total_amount"]
    df = invoice_balances(ledger, side, report_date, cols)
    return _classify(df, date_lit(report_date))


def aging_as_of(
    ledger: Ledger,
    side: Side,
    report_date: dt.date,
    partner_id: int | None = None,
) -> DataFrame:
    """The aging report as it stood on ``report_date``, for one partner or all,
    sorted by partner code, invoice date and invoice number."""
    if partner_id is not None:
        own = ledger.invoices(side).filter(F.col(side.partner_id) == F.lit(partner_id))
        ledger = with_invoices(ledger, side, own)
    df = aging_as_of_rows(ledger, side, report_date)
    return df.select(*report_columns(side)).orderBy(side.partner_code, "invoice_date", "invoice_number")


def register_aging_views(ledger: Ledger, today: dt.date) -> None:
    """Exposes both live aging results to SQL as temporary views ar_aging and ap_aging."""
    aging(ledger, AR, today).createOrReplaceTempView("ar_aging")
    aging(ledger, AP, today).createOrReplaceTempView("ap_aging")


AGING_LISTING_SQL = """
SELECT 'AR' AS side, invoice_number, customer_name AS partner_name,
       remaining_amount, overdue_days, aging_bucket
FROM ar_aging
UNION ALL
SELECT 'AP' AS side, invoice_number, supplier_name AS partner_name,
       remaining_amount, overdue_days, aging_bucket
FROM ap_aging
"""


def aging_listing(ledger: Ledger, today: dt.date) -> DataFrame:
    """Both sides' aging listed through SQL over the registered views."""
    register_aging_views(ledger, today)
    return ledger.spark.sql(AGING_LISTING_SQL)
