"""Open items in FIFO order and open totals per partner."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import code_key
from ledgerflow.model import TOTAL, Ledger, Side
from ledgerflow.operators.aging import invoice_balances, live, with_invoices
from ledgerflow.operators.fifo import fifo_running
from ledgerflow.operators.lineage import lookup_side

_OPEN_COLS = ["invoice_id", "invoice_number", "invoice_date", "due_date", "total_amount", "status"]


def open_invoices(ledger: Ledger, side: Side, partners: DataFrame | None = None) -> DataFrame:
    """Live invoices of live partners with a positive balance (payments of any date).

    ``partners`` (a DataFrame with the side's partner id column) restricts the
    work to those partners before any payment is joined.
    """
    if partners is not None:
        ids = lookup_side(partners.select(side.partner_id).distinct(), materialize=False)
        ledger = with_invoices(
            ledger, side, ledger.invoices(side).join(ids, side.partner_id, "left_semi")
        )
    rows = invoice_balances(ledger, side, None, _OPEN_COLS + [side.partner_id])
    return rows.filter(F.col("remaining_amount") > 0)


def open_items(ledger: Ledger, side: Side, partner_code: str | None = None) -> DataFrame:
    """Open invoices per partner in FIFO order (invoice_date, then invoice_id)."""
    partners = None
    if partner_code is not None:
        wanted = code_key(side.partner_code) == code_key(F.lit(partner_code))
        partners = ledger.partners(side).filter(wanted)
    items = open_invoices(ledger, side, partners).select(
        side.partner_id,
        side.partner_code,
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "due_date",
        "remaining_amount",
    )
    return fifo_running(items, side.partner_id).select(
        side.partner_id,
        side.partner_code,
        "invoice_id",
        "invoice_number",
        "invoice_date",
        "due_date",
        "remaining_amount",
        "fifo_position",
    )


def open_totals(ledger: Ledger, side: Side, partners: DataFrame | None = None) -> DataFrame:
    """Sum of positive balances per partner that has any (partner_id, open_balance)."""
    return (
        open_invoices(ledger, side, partners)
        .groupBy(side.partner_id)
        .agg(F.sum("remaining_amount").cast(TOTAL).alias("open_balance"))
    )


def open_balance(ledger: Ledger, side: Side) -> DataFrame:
    """Open total per live partner; 0.00 when nothing is owed.  Overpaid invoices
    do not reduce it."""
    partners = live(ledger.partners(side)).select(side.partner_id, side.partner_code)
    return (
        partners.join(open_totals(ledger, side), side.partner_id, "left")
        .withColumn("open_balance", F.coalesce("open_balance", F.lit(0)).cast(TOTAL))
        .select(side.partner_id, side.partner_code, "open_balance")
    )
