import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.model import AR
from ledgerflow.operators.aging import aging, aging_as_of, aging_clock_compat
from tests.conftest import customer, invoice, make_ledger, payment

TODAY = dt.date(2026, 7, 27)


def rows_by_id(df):
    return {r.invoice_id: r for r in df.collect()}


@pytest.mark.parametrize(
    "days_late,bucket",
    [(-1, "Current"), (0, "Current"), (1, "1-30 Days"), (30, "1-30 Days"), (31, "31-60 Days"),
     (60, "31-60 Days"), (61, "61-90 Days"), (90, "61-90 Days"), (91, "90+ Days")],
)
def test_bucket_boundaries(spark, days_late, bucket):
    due = TODAY - dt.timedelta(days=days_late)
    ledger = make_ledger(
        spark,
        customers=[customer(1)],
        ar_invoices=[invoice(1, 1, "2026-01-01", due.isoformat(), 100)],
    )
    row = aging(ledger, AR, TODAY).collect()[0]
    assert row.aging_bucket == bucket
    assert row.overdue_days == max(days_late, 0)


def test_balances_and_visibility(spark):
    tomorrow = (TODAY + dt.timedelta(days=1)).isoformat()
    ledger = make_ledger(
        spark,
        customers=[customer(1), customer(2, deleted=True)],
        ar_invoices=[
            invoice(1, 1, "2026-06-01", "2026-07-01", 100),
            invoice(2, 1, "2026-06-01", "2026-07-01", 100),
            invoice(3, 1, "2026-06-01", "2026-07-01", 100),
            invoice(4, 1, "2026-06-01", "2026-07-01", 100),
            invoice(5, 1, tomorrow, tomorrow, 100),
            invoice(6, 1, "2026-06-01", "2026-07-01", 100, deleted=True),
            invoice(7, 2, "2026-06-01", "2026-07-01", 100),
            invoice(8, 1, "2026-06-01", "2026-07-01", 100),
        ],
        ar_payments=[
            payment(1, 1, "2026-06-10", 30), payment(2, 1, "2026-06-11", 20),
            payment(3, 2, "2026-06-10", 120),
            payment(4, 3, "2026-06-10", 100, deleted=True),
            payment(5, 4, tomorrow, 100),
            payment(6, 8, TODAY.isoformat(), 100),
            payment(6, 8, TODAY.isoformat(), 100),  # an exact re-sent copy
        ],
    )
    live = rows_by_id(aging(ledger, AR, TODAY))
    assert set(live) == {1, 2, 3, 4, 5, 8}
    assert live[1].remaining_amount == Decimal("50.00")
    assert (live[2].remaining_amount, live[2].aging_bucket, live[2].overdue_days) == (
        Decimal("-20.00"), "Paid", 0)
    assert live[3].remaining_amount == Decimal("100.00")
    assert live[4].remaining_amount == Decimal("0.00")
    assert live[8].paid_amount == Decimal("100.00")
    report = {r.invoice_number: r for r in aging_as_of(ledger, AR, TODAY).collect()}
    assert "N-5" not in report
    assert report["N-4"].remaining_amount == Decimal("100.00")
    assert report["N-8"].remaining_amount == Decimal("0.00")


def test_report_order_and_customer_filter(spark):
    ledger = make_ledger(
        spark,
        customers=[customer(1, "B"), customer(2, "A")],
        ar_invoices=[
            invoice(1, 1, "2026-01-02", "2026-02-01", 10, "X2"),
            invoice(2, 1, "2026-01-02", "2026-02-01", 10, "X1"),
            invoice(3, 2, "2026-03-01", "2026-04-01", 10, "Y1"),
        ],
    )
    order = [r.invoice_number for r in aging_as_of(ledger, AR, TODAY).collect()]
    assert order == ["Y1", "X1", "X2"]
    only = [r.invoice_number for r in aging_as_of(ledger, AR, TODAY, partner_id=1).collect()]
    assert only == ["X1", "X2"]


def test_clock_compat_due_today(spark):
    ledger = make_ledger(
        spark,
        customers=[customer(1)],
        ar_invoices=[invoice(5, 1, "2026-07-10", "2026-08-10", 55)],
    )
    morning = aging_clock_compat(ledger, AR, dt.datetime(2026, 8, 10, 9, 0)).collect()[0]
    assert (morning.aging_bucket, morning.overdue_days) == ("90+ Days", 0)
    midnight = aging_clock_compat(ledger, AR, dt.datetime(2026, 8, 10, 0, 0)).collect()[0]
    assert (midnight.aging_bucket, midnight.overdue_days) == ("Current", 0)
    plain = aging(ledger, AR, dt.date(2026, 8, 10)).collect()[0]
    assert plain.aging_bucket == "Current"
