"""Settling invoices with money: receipts applied to sales invoices, and the
payment run over purchase invoices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import date_lit
from ledgerflow.model import AP, MONEY, TOTAL, Ledger
from ledgerflow.operators.aging import aging, live, unique_payments
from ledgerflow.operators.fifo import ordered_running


def due_payments(ledger: Ledger, pay_date: dt.date, days: int = 5, budget: Decimal | None = None) -> DataFrame:
    """What to pay on ``pay_date``: open purchase invoices due within ``days`` days,
    earliest first, until the budget is used up; the last one may be paid in part."""
    due = aging(ledger, AP, pay_date).filter(
        (F.col("remaining_amount") > 0) & (F.col("due_date") <= F.date_add(date_lit(pay_date), days))
    ).select("invoice_id", "supplier_id", "due_date", "remaining_amount")
    queue = ordered_running(due, [], ["due_date"], ["invoice_id"], "remaining_amount")
    amount = F.col("remaining_amount")
    if budget is not None:
        amount = F.least(amount, F.lit(budget).cast(TOTAL) - F.col("running_before"))
    last_id = ledger.ap_payments.agg(F.coalesce(F.max("payment_id"), F.lit(0))).first()[0]
    return queue.withColumn("amount_paid", amount.cast(MONEY)).filter(F.col("amount_paid") > 0).select(
        (F.col("position") + last_id).alias("payment_id"), "invoice_id", "supplier_id",
        date_lit(pay_date).alias("payment_date"), "amount_paid", F.lit("Bank Transfer").alias("payment_method"),
        F.when(F.col("amount_paid") == F.col("remaining_amount"), "Paid").otherwise("Partially Paid").alias("status_after"),
    )


def received_money(ledger: Ledger) -> DataFrame:
    """Customers' payments as plain receipts: who paid what and when, not for which invoice."""
    owners = live(ledger.ar_invoices).join(live(ledger.customers).select("customer_id"), "customer_id", "left_semi")
    return unique_payments(ledger.ar_payments).filter(F.col("amount_paid") > 0).join(
        owners.select("invoice_id", "customer_id"), "invoice_id"
    ).select(F.col("payment_id").alias("receipt_id"), "customer_id", "payment_date", "amount_paid")


# Invoices that a block of a customer's line holds on average.
BLOCK_INVOICES = 4


def apply_receipts(ledger: Ledger, receipts: DataFrame) -> DataFrame:
    """Fills each customer's invoices, oldest first, with its receipts, oldest first.

    Both are laid end to end on the customer's line of money, and a receipt pays
    the invoices that it lies over.  The line is cut into blocks that hold a few
    invoices each, and only rows of one block meet, so the work of a large
    customer is spread and grows with its rows.  One row per receipt and invoice,
    and one without an invoice for what a receipt has left.
    """
    invoices = live(ledger.ar_invoices).join(live(ledger.customers).select("customer_id"), "customer_id", "left_semi")
    invoices = invoices.filter(F.col("total_amount") > 0).select("customer_id", "invoice_id", "invoice_date", "total_amount")
    lines = invoices.groupBy("customer_id").agg(
        F.sum("total_amount").cast(TOTAL).alias("billed"),
        (F.sum("total_amount").cast("double") * BLOCK_INVOICES / F.count("*")).alias("width"),
    )
    cent = F.lit(Decimal("0.01"))
    block = lambda at: F.floor(at.cast("double") / F.col("width"))

    def laid(rows: DataFrame, day: str, key: str, value: str, prefix: str) -> DataFrame:
        return ordered_running(rows, ["customer_id"], [day], [key], value).join(lines, "customer_id", "left").withColumns({
            f"{prefix}_from": F.col("running_before"), f"{prefix}_to": F.col("running_after"),
        }).drop("running_before", "running_after", "position")

    def in_blocks(rows: DataFrame, prefix: str) -> DataFrame:
        end = F.least(F.col(f"{prefix}_to"), F.col("billed")) - cent
        return rows.withColumn("block", F.explode(F.sequence(block(F.col(f"{prefix}_from")), block(end))))

    money = laid(receipts, "payment_date", "receipt_id", "amount_paid", "money")
    bills = in_blocks(laid(invoices, "invoice_date", "invoice_id", "total_amount", "bill"), "bill").drop("billed", "width")
    start = F.greatest("money_from", "bill_from")
    share = F.least("money_to", "bill_to") - start
    # A receipt and an invoice may share several blocks; the one where they begin to overlap counts.
    settled = in_blocks(money.filter(F.col("money_from") < F.col("billed")), "money").join(bills, ["customer_id", "block"]).filter(
        (share > 0) & (F.col("block") == block(start))
    ).select("receipt_id", "customer_id", "invoice_id", share.cast(MONEY).alias("allocated"),
             F.greatest("payment_date", "invoice_date").alias("applied_on"))
    rest = F.col("money_to") - F.greatest(F.col("money_from"), F.coalesce("billed", F.lit(0)))
    unused = money.filter(rest > 0).select(
        "receipt_id", "customer_id", F.lit(None).cast("long").alias("invoice_id"), rest.cast(MONEY).alias("allocated"),
        F.lit(None).cast("date").alias("applied_on"),
    )
    return settled.unionByName(unused)
