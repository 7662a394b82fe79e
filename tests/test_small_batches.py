"""Small changes cost little: streams and stores do no work on what a batch leaves alone."""

import datetime as dt
import os

from ledgerflow.model import AR, SCHEMAS, empty_ledger
from ledgerflow.operators import loading, quality
from ledgerflow.operators.aging import of_partner
from ledgerflow.operators.lineage import cut
from ledgerflow.plans import publishing
from ledgerflow.plans.workspace import new_run_dir
from ledgerflow.sources.ledger_io import write_ledger
from tests.conftest import customer, invoice, make_ledger, payment

NOW = dt.datetime(2026, 6, 30, 18, 0)


def test_changed_rows_take_the_place_of_stored_ones(spark):
    # Two rows share id 2, as after a faulty export.
    rows = [invoice(n, 1, "2026-01-01", "2026-02-01", 100, number) for n, number in ((1, "A"), (2, "B"), (2, "C"), (3, "D"))]
    plain = new_run_dir(spark, "plain")
    write_ledger(make_ledger(spark, customers=[customer(1)], ar_invoices=rows), plain)
    store = publishing.create_store(spark, plain, new_run_dir(spark, "store"))
    stored = store.manifest()["tables"]["ar_invoices"]
    for ids, status in (((1, 2), "Paid"), ((2, 3), "Partially Paid")):
        changes = spark.createDataFrame([(n, status) for n in ids], "invoice_id long, status_after string")
        store.publish(changed={"ar_invoices": publishing.maintenance.set_status(store.read().ar_invoices, changes, NOW)})
    assert store.manifest()["tables"]["ar_invoices"] == stored
    found = sorted((r.invoice_number, r.status) for r in store.read().ar_invoices.collect())
    assert found == [("A", "Paid"), ("B", "Partially Paid"), ("C", "Partially Paid"), ("D", "Partially Paid")]
    assert store.read().ar_invoices.schema.names == SCHEMAS["ar_invoices"].names


def test_a_small_result_is_kept_in_few_parts(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        kept = cut(spark.range(50).groupBy("id").count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert kept.count() == 50 and kept.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_one_partner_s_aging_reads_its_own_rows(spark):
    issued = ("2026-01-01", "2026-02-01", 100)
    ledger = make_ledger(
        spark, customers=[customer(1), customer(2)], ar_invoices=[invoice(1, 1, *issued), invoice(2, 2, *issued)],
        ar_payments=[payment(1, 1, "2026-01-05", 10), payment(2, 2, "2026-01-05", 10)],
    )
    own = of_partner(ledger, AR, "cust-002 ")
    assert [r.invoice_id for r in own.ar_invoices.collect()] == [r.invoice_id for r in own.ar_payments.collect()] == [2]


def test_keys_are_counted_in_tasks_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "KEYS_A_TASK", 5)
    issued = ("2026-01-01", "2026-02-01", 100)
    ledger = make_ledger(spark, customers=[customer(1)], ar_invoices=[invoice(n, 1, *issued, number="N-1" if n < 3 else None) for n in range(1, 21)])
    facts = quality.table_facts(ledger, "ar_invoices")
    assert quality.by_key(facts).rdd.getNumPartitions() == 1 + 60 // 5
    found = {(r.row_id, r.rule, r.column_name) for r in quality.violations(ledger).collect()}
    assert found == {(1, "UNIQUE", "invoice_number"), (2, "UNIQUE", "invoice_number")}


def test_rows_are_not_shuffled_to_find_the_refused_ones(spark):
    given = make_ledger(spark, customers=[customer(1), customer(2, code="CUST-001")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        refused = loading.load_records(empty_ledger(spark), {"customers": given.customers}, NOW).refused["customers"]
        assert [r.customer_id for r in refused.collect()] == [2]
        assert "SortMergeJoin" not in refused._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
