"""Worked examples of the month-end and audit reports."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.operators.closing import (
    bad_debt_allowance, doubled_supplier_invoices, invoice_versions, restated_balances, tax_return,
)
from tests.conftest import D, customer, invoice, make_ledger, payment, supplier


def test_unused_tax_credit_is_carried_on(spark):
    def taxed(iid, day, tax):
        row = list(invoice(iid, 1, day, day, 100))
        row[6] = D(tax)
        return tuple(row)

    ledger = make_ledger(
        spark, ar_invoices=[taxed(1, "2026-04-03", 10)], ap_invoices=[taxed(2, "2026-01-31", 5), taxed(3, "2026-02-01", 3)]
    )
    rows = tax_return(ledger).orderBy("month").collect()
    assert [(r.month.month, r.credit_in, r.tax_payable, r.credit_out) for r in rows] == [(1, 0, 0, 5), (2, 5, 0, 8), (3, 8, 0, 8), (4, 8, 2, 0)]
    assert tax_return(make_ledger(spark)).count() == 0


def test_doubled_invoices_across_branches(spark):
    ledger = make_ledger(
        spark, suppliers=[supplier(1, tax="a1 "), supplier(2, tax="A1"), supplier(3, tax=" "), supplier(4, tax=None)],
        ap_invoices=[
            invoice(11, 2, "2026-01-01", "2026-02-01", 50), invoice(10, 1, "2026-01-31", "2026-02-01", 50), invoice(12, 1, "2026-03-02", "2026-04-01", 50),
            invoice(13, 1, "2026-04-02", "2026-05-01", 50), invoice(14, 3, "2026-01-01", "2026-02-01", 50), invoice(15, 4, "2026-01-01", "2026-02-01", 50),
        ],
        ap_payments=[payment(1, 10, "2026-02-01", 50), payment(2, 11, "2026-02-01", 30)],
    )
    rows = doubled_supplier_invoices(ledger, dt.date(2026, 6, 30)).collect()
    assert sorted((r.group_id, r.invoice_id, r.paid_twice) for r in rows) == [(10, 10, 30), (10, 11, 30), (10, 12, 30)]


def test_versions_of_an_invoice(spark):
    at = lambda day: dt.datetime(2026, 5, day)
    ledger = make_ledger(spark, ar_invoices=[invoice(1, 1, "2026-01-01", "2026-02-01", 5), invoice(2, 1, "2026-01-01", "2026-02-01", 5)])
    changes = [
        (4, "AR", 1, None, "", None, at(3)), (1, "ar", 1, "Void", None, None, at(2)), (2, "AR", 1, "Paid", None, None, at(2)),
        (3, "AR", 1, "Paid", None, False, at(2)), (5, "AR", 1, "Paid", None, None, at(4)), (6, "AR", 9, "Paid", None, None, at(4)),
    ]
    updates = spark.createDataFrame(
        changes, "update_id long, side string, invoice_id long, new_status string, new_description string, set_deleted boolean, changed_at timestamp_ntz"
    )
    rows = invoice_versions(ledger, updates).orderBy("invoice_id", "version").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (1, 1, "Unpaid", None, False, None, at(2)), (1, 2, "Paid", None, False, at(2), at(3)), (1, 3, "Paid", "", False, at(3), None),
        (2, 1, "Unpaid", None, False, None, None),
    ]


def test_balances_restated_by_late_entries(spark):
    ledger = make_ledger(
        spark, customers=[customer(1)], ar_invoices=[invoice(1, 1, "2025-01-10", "2025-02-01", 100)],
        ar_payments=[payment(1, 1, "2025-11-20", 30), payment(1, 1, "2025-11-20", 30)],
    )
    # Everything was recorded on 2026-01-01, so December (closed on 5 January) is right and November is not.
    rows = restated_balances(ledger, dt.date(2025, 10, 1), dt.date(2026, 1, 1)).orderBy("month_end").collect()
    assert [tuple(r) for r in rows] == [
        (dt.date(2025, 10, 31), 1, D(0), D(100), D(0), D(100)), (dt.date(2025, 11, 30), 1, D(0), D(100), D(30), D(70)),
    ]


def test_allowance_from_past_losses(spark):
    ledger = make_ledger(
        spark, customers=[customer(1)],
        ar_invoices=[invoice(1, 1, "2024-12-31", "2025-01-31", 100), invoice(2, 1, "2025-12-01", "2026-01-31", 30)],
        ar_payments=[payment(1, 1, "2025-06-01", 60)],
    )
    rows = bad_debt_allowance(ledger, dt.date(2025, 12, 31)).orderBy("aging_bucket").collect()
    assert [tuple(r) for r in rows] == [(1, "90+ Days", D(40), None, None), (1, "Current", D(30), D("0.4"), D(12))]
    assert bad_debt_allowance(ledger, dt.date(2025, 12, 30)).filter(F.col("loss_rate").isNotNull()).count() == 0
