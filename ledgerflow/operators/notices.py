"""Overdue reminders for customers and due-soon lists for the payables team."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import date_lit
from ledgerflow.functions.html import escape_html, iso_date, money_text
from ledgerflow.model import AP, AR, TOTAL, Ledger
from ledgerflow.operators.aging import aging, live

# Days a reminder gives the customer to pay.
PAY_BY_DAYS = 3
# Default look-ahead of the due-soon list.
DUE_SOON_DAYS = 5
# Lines the digest lists; the rest are counted as omitted.
DIGEST_MAX_LINES = 500


def overdue_reminders(ledger: Ledger, today: dt.date) -> DataFrame:
    """One row per overdue sales invoice with the customer's e-mail and a pay-by date."""
    emails = live(ledger.customers).select("customer_id", "email")
    return (
        aging(ledger, AR, today)
        .filter(F.col("overdue_days") > 0)
        .join(emails, "customer_id", "left")
        .select(
            "invoice_id",
            "invoice_number",
            "customer_code",
            "customer_name",
            "email",
            "invoice_date",
            "due_date",
            "overdue_days",
            "remaining_amount",
            F.date_add(date_lit(today), PAY_BY_DAYS).alias("pay_by"),
        )
    )


def render_reminders(reminders: DataFrame) -> DataFrame:
    """An HTML body per reminder; every value is escaped."""
    e = escape_html
    html = F.concat(
        F.lit("<html><body><p>Dear "),
        e(F.col("customer_name")),
        F.lit(",</p><p>Our records show that the invoice below is overdue.</p><table>"),
        F.lit("<tr><th>Invoice number</th><td>"),
        e(F.col("invoice_number")),
        F.lit("</td></tr><tr><th>Invoice date</th><td>"),
        e(iso_date(F.col("invoice_date"))),
        F.lit("</td></tr><tr><th>Due date</th><td>"),
        e(iso_date(F.col("due_date"))),
        F.lit("</td></tr><tr><th>Days overdue</th><td>"),
        e(F.col("overdue_days")),
        F.lit("</td></tr><tr><th>Amount due</th><td>"),
        e(money_text(F.col("remaining_amount"))),
        F.lit("</td></tr></table><p>Please pay by "),
        e(iso_date(F.col("pay_by"))),
        F.lit(". If you have already paid, please ignore this message.</p></body></html>"),
    )
    return reminders.select("invoice_id", "email", html.alias("html"))


def due_soon(ledger: Ledger, today: dt.date, days: int = DUE_SOON_DAYS) -> DataFrame:
    """Open purchase invoices falling due between today and today + days."""
    t = date_lit(today)
    return (
        aging(ledger, AP, today)
        .filter(
            (F.col("remaining_amount") > 0)
            & (F.col("due_date") >= t)
            & (F.col("due_date") <= F.date_add(t, days))
        )
        .select(
            "invoice_id",
            "invoice_number",
            "supplier_code",
            "supplier_name",
            "due_date",
            "remaining_amount",
            F.datediff(F.col("due_date"), t).alias("days_to_due"),
        )
    )


def render_digest(due: DataFrame, max_lines: int = DIGEST_MAX_LINES) -> DataFrame:
    """Folds the due-soon list into one HTML table row, also when nothing is due.

    Only the first ``max_lines`` rows (by due date, then number) are listed; they
    are picked with a top-k, so the single output row holds a bounded list while
    the counts and the total cover every due invoice.
    """
    listed_ids = (
        due.orderBy("due_date", "invoice_number", "invoice_id")
        .limit(max_lines)
        .select("invoice_id", F.lit(True).alias("_listed"))
    )
    marked = due.join(F.broadcast(listed_ids), "invoice_id", "left")
    line = F.struct(
        F.col("due_date").alias("d"),
        F.col("invoice_number").alias("n"),
        F.col("invoice_id").alias("i"),
        F.concat(
            F.lit("<tr><td>"),
            escape_html(F.col("invoice_number")),
            F.lit("</td><td>"),
            escape_html(F.col("supplier_name")),
            F.lit("</td><td>"),
            escape_html(iso_date(F.col("due_date"))),
            F.lit("</td><td>"),
            escape_html(money_text(F.col("remaining_amount"))),
            F.lit("</td></tr>"),
        ).alias("h"),
    )
    agg = marked.agg(
        F.count(F.lit(1)).alias("due_count"),
        F.coalesce(F.sum("remaining_amount"), F.lit(0)).cast(TOTAL).alias("due_total"),
        F.count("_listed").alias("listed_count"),
        F.array_sort(F.collect_list(F.when(F.col("_listed"), line))).alias("_lines"),
    )
    html = F.concat(
        F.lit("<html><body><p>Purchase invoices falling due soon: "),
        F.col("due_count").cast("string"),
        F.lit(", total "),
        escape_html(money_text(F.col("due_total"))),
        F.lit(".</p><table><tr><th>Invoice number</th><th>Supplier</th><th>Due date</th>"
              "<th>Balance</th></tr>"),
        F.array_join(F.transform(F.col("_lines"), lambda x: x["h"]), ""),
        F.lit("</table>"),
        F.when(
            F.col("due_count") > F.col("listed_count"),
            F.concat(
                F.lit("<p>"),
                (F.col("due_count") - F.col("listed_count")).cast("string"),
                F.lit(" more not listed.</p>"),
            ),
        ).otherwise(F.lit("")),
        F.lit("</body></html>"),
    )
    return agg.select(
        "due_count",
        "due_total",
        "listed_count",
        (F.col("due_count") - F.col("listed_count")).alias("omitted_count"),
        html.alias("html"),
    )
