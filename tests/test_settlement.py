"""Receipts, payment runs and the daily close, on small ledgers made up for these tests and on the tables."""

import collections
import datetime as dt
import random
from decimal import Decimal

from ledgerflow.operators.collections import cash_forecast
from ledgerflow.operators.settlement import apply_receipts, due_payments, received_money
from ledgerflow.plans import jobs, publishing
from ledgerflow.plans.workspace import new_run_dir
from ledgerflow.sources.ledger_io import read_ledger
from tests.conftest import customer, invoice, make_ledger, payment, supplier


def test_receipts_fill_the_oldest_invoices(spark):
    """Against a plain loop over both queues."""
    rng = random.Random(3)
    day = lambda: f"2026-01-{rng.randint(1, 28):02d}"
    owners = {i: rng.choice([1, 1, 1, 2, 3]) for i in range(1, 61)}
    bills = [invoice(i, c, day(), "2026-02-01", rng.choice([0, -5, 1, 40, 4000])) for i, c in owners.items()]
    money = [payment(i, rng.randint(1, 60), day(), rng.choice([0.01, 30, 900, 6000])) for i in range(1, 50)]
    ledger = make_ledger(spark, customers=[customer(1), customer(2), customer(3)], ar_invoices=bills, ar_payments=money + money[:5])
    expected = {}
    for c in (1, 2, 3):
        queue = collections.deque([b[0], b[3], b[7]] for b in sorted(bills, key=lambda b: (b[3], b[0])) if b[2] == c and b[7] > 0)
        for p in sorted((p for p in money if owners[p[2]] == c), key=lambda p: (p[3], p[0])):
            left = p[4]
            while left and queue:
                part = min(left, queue[0][2])
                expected[p[0], queue[0][0]] = (part, max(p[3], queue[0][1]))
                left, queue[0][2] = left - part, queue[0][2] - part
                if not queue[0][2]:
                    queue.popleft()
            if left:
                expected[p[0], None] = (left, None)
    rows = apply_receipts(ledger, received_money(ledger)).collect()
    assert {(r.receipt_id, r.invoice_id): (r.allocated, r.applied_on) for r in rows} == expected and len(rows) == len(expected)


def test_payment_run_stays_within_its_budget(spark):
    ledger = make_ledger(
        spark, suppliers=[supplier(1)], ap_payments=[payment(7, 1, "2026-01-05", 10)],
        ap_invoices=[invoice(1, 1, "2026-01-01", "2026-02-03", 100), invoice(2, 1, "2026-01-01", "2026-02-01", 50),
                     invoice(3, 1, "2026-01-01", "2026-02-03", 30), invoice(4, 1, "2026-01-01", "2026-02-20", 30)],
    )
    run = lambda budget: [(r.payment_id, r.invoice_id, int(r.amount_paid), r.status_after)
                          for r in due_payments(ledger, dt.date(2026, 2, 1), 5, budget).orderBy("payment_id").collect()]
    assert run(None) == [(8, 2, 50, "Paid"), (9, 1, 90, "Paid"), (10, 3, 30, "Paid")]
    assert run(Decimal(70)) == [(8, 2, 50, "Paid"), (9, 1, 20, "Partially Paid")]
    assert run(Decimal(50)) == [(8, 2, 50, "Paid")]


def test_second_payment_run_and_second_close_change_nothing(spark, data_dir):
    source, root = f"{data_dir}/sf0.001", new_run_dir(spark, "closed")
    balances = lambda df: {(r.side, r.invoice_id): r.remaining_amount for r in df.collect()}
    first = balances(publishing.daily_close(spark, source, target=root))
    assert balances(publishing.daily_close(spark, root, inputs=source)) == first
    paid = publishing.supplier_payment_run(spark, root)
    assert paid.count() > 0 and publishing.supplier_payment_run(spark, root).count() == 0
    statuses = {r.invoice_id: r.status for r in read_ledger(spark, root).ap_invoices.collect()}
    assert all(statuses[r.invoice_id] == "Paid" for r in paid.collect())
    publishing.apply_receipts(spark, root)
    stored = read_ledger(spark, root).ar_payments
    assert stored.select("payment_id").distinct().count() == stored.count() > 0
    assert jobs.overpaid_invoices(spark, root).filter("side = 'AR'").isEmpty()


def test_forecast_learns_the_usual_delay(spark):
    """One invoice of 100 a week, always paid ten days after it falls due."""
    start = dt.date(2025, 1, 6)
    issued = [start + dt.timedelta(days=7 * n) for n in range(70)]
    later = lambda day, n: (day + dt.timedelta(days=n)).isoformat()
    ledger = make_ledger(
        spark, customers=[customer(1)],
        ar_invoices=[invoice(n, 1, later(day, 0), later(day, 14), 100) for n, day in enumerate(issued)],
        ar_payments=[payment(n, n, later(day, 24), 100) for n, day in enumerate(issued)],
    )
    rows = cash_forecast(ledger, issued[60]).orderBy("week").collect()
    assert [int(r.expected_in) for r in rows] == [100] * 4 + [0] * 9
    assert [int(r.scheduled_in) for r in rows][:3] == [300, 100, 0]
    assert len(rows) == 13 and all(r.scheduled_out == 0 for r in rows)
