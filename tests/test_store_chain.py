import pytest

from ledgerflow.model import INPUT_SCHEMAS
from ledgerflow.operators.maintenance import assign_ids
from ledgerflow.plans import jobs, publishing
from ledgerflow.plans.workspace import new_run_dir
from ledgerflow.sources.ledger_io import ConcurrentWrite, LedgerStore, read_ledger, write_ledger
from tests.conftest import STAMP, customer, invoice, make_ledger, payment, supplier


def test_jobs_go_on_from_a_published_ledger(spark):
    ledger = make_ledger(
        spark, customers=[customer(1)], suppliers=[supplier(1)],
        ar_invoices=[invoice(1, 1, "2026-01-01", "2026-02-01", 100), invoice(2, 1, "2026-01-02", "2026-02-01", 50)],
        ap_invoices=[invoice(9, 1, "2026-01-01", "2026-02-01", 120)],
    )
    plain, root = new_run_dir(spark, "plain"), new_run_dir(spark, "store")
    write_ledger(ledger, plain)
    publishing.create_store(spark, plain, root)
    payments = publishing.netting_single_pair(spark, root, "CUST-001", "SUPP-001").collect()
    assert sorted((p.side, p.invoice_id, int(p.amount_paid)) for p in payments) == [("AP", 9, 120), ("AR", 1, 100), ("AR", 2, 20)]
    statuses = {r.invoice_id: r.status for r in read_ledger(spark, root).ar_invoices.collect()}
    assert statuses == {1: "Paid", 2: "Partially Paid"}
    balances = {r.customer_id: int(r.open_balance) for r in jobs.ar_open_balance(spark, root).collect()}
    assert balances == {1: 30}


def test_only_one_writer_follows_a_version(spark):
    plain, root = new_run_dir(spark, "plain"), new_run_dir(spark, "store")
    write_ledger(make_ledger(spark, customers=[customer(1)]), plain)
    publishing.create_store(spark, plain, root)
    first, second = LedgerStore(spark, root), LedgerStore(spark, root)
    first.read(), second.read()
    first.publish(info={"writer": "first"})
    with pytest.raises(ConcurrentWrite):
        second.publish(info={"writer": "second"})
    assert second.manifest()["info"] == {"writer": "first"}
    second.read()
    second.publish(info={"writer": "second"})
    assert second.manifest()["info"] == {"writer": "second"}


def test_new_ids_follow_the_order_of_each_side(spark):
    rows = [("AR" if n % 3 else "AP", n % 7, n) for n in range(500)]
    floors = spark.createDataFrame([("AR", 1000), ("AP", 0)], "side string, max_id long")
    frame = spark.createDataFrame(rows, "side string, day int, invoice_id long").repartition(5)
    numbered = assign_ids(frame, "payment_id", floors, ["day", "invoice_id"]).collect()
    for side, floor in (("AR", 1000), ("AP", 0)):
        expected = sorted(r[1:] for r in rows if r[0] == side)
        found = sorted((r.payment_id, r.day, r.invoice_id) for r in numbered if r.side == side)
        assert found == [(floor + n, *row) for n, row in enumerate(expected, 1)]
    assert assign_ids(frame.filter("day > 99"), "payment_id", floors, ["day", "invoice_id"]).count() == 0


def test_appended_payments_have_ids_and_defaults(spark):
    ledger = make_ledger(
        spark, customers=[customer(1)], suppliers=[supplier(1)],
        ar_invoices=[invoice(2, 1, "2026-01-01", "2026-02-01", 100), invoice(1, 1, "2026-01-02", "2026-02-01", 50)],
        ap_invoices=[invoice(9, 1, "2026-01-01", "2026-02-01", 120)], ar_payments=[payment(40, 1, "2026-01-05", 10)],
    )
    location = new_run_dir(spark, "plain")
    write_ledger(ledger, location)
    requests = [(1, STAMP, "CUST-001", "SUPP-001", None)]
    spark.createDataFrame(requests, INPUT_SCHEMAS["netting_requests"]).write.parquet(f"{location}/netting_requests.parquet")
    paid = publishing.append_payments(spark, location).collect()
    assert sorted((p.side, p.payment_id, p.invoice_id, int(p.amount_paid)) for p in paid) == [
        ("AP", 1, 9, 120), ("AR", 41, 2, 100), ("AR", 42, 1, 20),
    ]
    assert {(p.payment_method, p.is_deleted) for p in paid} == {("Netting", False)}
