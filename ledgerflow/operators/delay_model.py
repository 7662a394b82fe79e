"""Payment delay model: how many days an open sales invoice will take to be paid.

Training data are the settled invoices: live invoices of live customers whose
payments reach the total.  An invoice is settled on the date its cumulative
payments (in payment-date order) first reach the total; its days to pay are
that date minus the invoice date.  Customers here pay a fairly steady number of
days after the invoice whatever its terms, so the model learns each customer's
median days to pay and shrinks it towards the ledger-wide median when the
customer has few settled invoices:

    days(c) = (n_c * median_c + K * median_all) / (n_c + K)

An open invoice is then expected to be paid ``days(c)`` after its invoice date,
but never before the valuation date.  On later settlements held out from
training this beats both "paid on the due date" and "a ledger-wide median
lateness" (see the tests).  Everything is an aggregate or a
window over one invoice's payments, so it scales with the ledger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import date_lit
from ledgerflow.model import AR, Ledger
from ledgerflow.operators.aging import aging, live, unique_payments

# Weight, in invoices, of the ledger-wide median against a customer's own.
PRIOR_WEIGHT = 20
# Accuracy of the median sketches (rank error at most n / accuracy).
MEDIAN_ACCURACY = 10000


def settled_invoices(ledger: Ledger, settled_by: dt.date | None = None) -> DataFrame:
    """Invoices whose payments reach the total: settle date, days to pay, lateness.

    With ``settled_by``, only payments dated up to it count, so that a model can
    be trained on the past and judged on what happened later.
    """
    inv = (
        live(ledger.ar_invoices)
        .join(live(ledger.customers).select("customer_id"), "customer_id", "inner")
        .select("invoice_id", "customer_id", "invoice_date", "due_date", "total_amount")
    )
    pays = ledger.ar_payments
    if settled_by is not None:
        pays = pays.filter(F.col("payment_date") <= date_lit(settled_by))
    pays = unique_payments(pays).select("invoice_id", "payment_id", "payment_date", "amount_paid")
    w = Window.partitionBy("invoice_id").orderBy("payment_date", "payment_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = pays.join(inv, "invoice_id", "inner").withColumn("_paid", F.sum("amount_paid").over(w))
    settled = (
        running.filter(F.col("_paid") >= F.col("total_amount"))
        .groupBy("invoice_id", "customer_id", "invoice_date", "due_date")
        .agg(F.min("payment_date").alias("settled_on"))
    )
    return settled.withColumn("days_to_pay", F.datediff("settled_on", "invoice_date")).withColumn(
        "lateness", F.datediff("settled_on", "due_date")
    )


def overall_median(settled: DataFrame, column: str = "days_to_pay") -> int:
    """Ledger-wide median of a column (one number, 0 without history)."""
    value = settled.agg(F.percentile_approx(column, 0.5, MEDIAN_ACCURACY)).first()[0]
    return int(value) if value is not None else 0


def fit(settled: DataFrame, prior: int) -> DataFrame:
    """Per customer: settled count, own median days to pay and the shrunk estimate."""
    per_customer = settled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("settled_count"),
        F.percentile_approx("days_to_pay", 0.5, MEDIAN_ACCURACY).alias("median_days"),
    )
    k = F.lit(PRIOR_WEIGHT)
    return per_customer.withColumn(
        "expected_days",
        F.round(
            (F.col("settled_count") * F.col("median_days") + k * F.lit(prior))
            / (F.col("settled_count") + k)
        ).cast("int"),
    )


def predict(ledger: Ledger, today: dt.date, model: DataFrame, prior: int) -> DataFrame:
    """Expected payment date and days to pay of every open sales invoice."""
    t = date_lit(today)
    open_rows = aging(ledger, AR, today).filter(F.col("remaining_amount") > 0)
    days = F.coalesce(F.col("expected_days"), F.lit(prior))
    expected = F.greatest(F.date_add(F.col("invoice_date"), days), t)
    return (
        open_rows.join(model.select("customer_id", "settled_count", "expected_days"), "customer_id", "left")
        .select(
            "invoice_id",
            "customer_id",
            "invoice_date",
            "due_date",
            "remaining_amount",
            expected.alias("expected_payment_date"),
            F.datediff(expected, F.col("invoice_date")).alias("expected_days_to_pay"),
            F.datediff(expected, t).alias("expected_days_from_today"),
            F.coalesce(F.col("settled_count"), F.lit(0)).alias("history_count"),
        )
    )


def payment_delay_forecast(ledger: Ledger, today: dt.date) -> DataFrame:
    settled = settled_invoices(ledger, settled_by=today)
    prior = overall_median(settled)
    return predict(ledger, today, fit(settled, prior), prior)
