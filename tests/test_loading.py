"""Importing and appending records, against deciding row after row."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow.model import SCHEMAS, TABLES
from ledgerflow.operators.quality import DOMAINS, FOREIGN_KEYS, MAX_LENGTH, NON_NEGATIVE, NULLABLE, POSITIVE, UNIQUE, violations
from ledgerflow.plans import publishing
from ledgerflow.plans.workspace import new_run_dir
from ledgerflow.sources.ledger_io import LedgerStore, SchemaMismatch, read_ledger, read_records, write_ledger
from tests.conftest import STAMP, customer, invoice, make_ledger, payment, supplier


def first_broken(table, row):
    fields = SCHEMAS[table].fieldNames()
    if any(row[c] is None for c in fields if c not in NULLABLE):
        return "NOT_NULL"
    if any(row[c] is not None and len(row[c]) > MAX_LENGTH[c] for c in fields if c in MAX_LENGTH):
        return "LENGTH"
    if any(row[c] <= 0 for c in fields if c in POSITIVE) or any(row[c] < 0 for c in fields if c in NON_NEGATIVE):
        return "POSITIVE"
    if any(row[c] not in DOMAINS[c] for c in fields if c in DOMAINS):
        return "DOMAIN"
    if "due_date" in fields and row["due_date"] < row["invoice_date"]:
        return "DUE_DATE"
    return None


def one_by_one(tables):
    """(table, source id) -> (new id, parent id, reason), for tables of unique ids."""
    out = {}
    for table in TABLES:
        id_column, number = UNIQUE[table]
        held, last = set(), 0
        for row in sorted({tuple(r): r for r in tables[table]}.values(), key=lambda r: r[id_column]):
            reason, parent = first_broken(table, row), None
            if reason is None and table in FOREIGN_KEYS:
                column, parents, _ = FOREIGN_KEYS[table]
                parent = out.get((parents, row[column]), (None,))[0]
                reason = None if parent else "FOREIGN_KEY"
            key = row[number].rstrip(" ").upper() if row[number] else None
            if reason is None and key in held:
                reason = "UNIQUE"
            if reason is None:
                held.add(key)
                last += 1
            out[table, row[id_column]] = (last, parent, None) if reason is None else (None, None, reason)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_import_equals_deciding_one_by_one(spark, data_dir, folder):
    source = f"{data_dir}/{folder}"
    root = new_run_dir(spark, "imported")
    found = publishing.ledger_import(spark, source, target=root).collect()
    ledger = read_ledger(spark, source)
    tables = {name: df.collect() for name, df in ledger.items()}
    assert {(r.table_name, r.source_id): (r.new_id, r.parent_id, r.reason) for r in found} == one_by_one(tables)
    assert len(found) == sum(len({tuple(r) for r in rows}) for rows in tables.values())
    store = LedgerStore(spark, root)
    loaded = store.read()
    assert violations(loaded).count() == 0
    for name in TABLES:
        refused = store.read_extra(f"refused_{name}")
        assert loaded.table(name).count() + refused.count() == len({tuple(r) for r in tables[name]})
        assert refused.columns == [*SCHEMAS[name].fieldNames(), "reason"]
        assert refused.drop("reason").exceptAll(ledger.table(name)).count() == 0


def test_refused_parents_refuse_their_children_and_free_their_numbers(spark):
    bad = invoice(1, 5, "2026-01-01", "2025-01-01", 10, number="A")
    ledger = make_ledger(
        spark, customers=[customer(5), customer(9, code="cust-005 "), customer(9, code="CUST-X")],
        ar_invoices=[bad, invoice(2, 5, "2026-01-01", "2026-01-01", 10, number="a "), invoice(3, 9, "2026-01-01", "2026-01-01", 10)],
        ar_payments=[payment(1, 1, "2026-01-05", 1), payment(2, 2, "2026-01-05", 1), payment(2, 2, "2026-01-05", 1)],
    )
    source = new_run_dir(spark, "plain")
    write_ledger(ledger, source)
    found = {(r.table_name, r.source_id, r.new_id, r.parent_id, r.reason) for r in publishing.ledger_import(spark, source).collect()}
    assert found == {
        ("customers", 5, 1, None, None), ("customers", 9, 2, None, None), ("customers", 9, None, None, "UNIQUE"),
        ("ar_invoices", 1, None, None, "DUE_DATE"), ("ar_invoices", 2, 1, 1, None), ("ar_invoices", 3, 2, 2, None),
        ("ar_payments", 1, None, None, "FOREIGN_KEY"), ("ar_payments", 2, 1, 1, None),
    }


def test_appending_records_with_defaults(spark):
    ledger = make_ledger(spark, customers=[customer(7)], ar_invoices=[invoice(40, 7, "2026-01-01", "2026-02-01", 100, number="N-1")])
    source, root, more = (new_run_dir(spark, name) for name in ("plain", "store", "more"))
    write_ledger(ledger, source)
    publishing.create_store(spark, source, root)
    day = dt.date(2026, 3, 1)
    rows = [(1, "n-1", 7, day, day, 5), (2, "N-2", 7, day, day, 5), (3, "N-3", 8, day, day, 5)]
    invoices = spark.createDataFrame(rows, "invoice_id long, invoice_number string, customer_id long, invoice_date date, due_date date, n int")
    money = F.col("n").cast("decimal(18,2)")
    invoices.withColumn("amount", money).withColumn("total_amount", money).drop("n").write.parquet(f"{more}/ar_invoices.parquet")
    spark.createDataFrame([payment(1, 2, "2026-03-02", 5), payment(2, 40, "2026-03-02", 5)], SCHEMAS["ar_payments"]).write.parquet(f"{more}/ar_payments.parquet")
    found = {(r.table_name, r.source_id): (r.new_id, r.parent_id, r.reason) for r in publishing.append_records(spark, root, more, STAMP).collect()}
    assert found == {
        ("ar_invoices", 1): (None, None, "UNIQUE"), ("ar_invoices", 2): (41, 7, None), ("ar_invoices", 3): (None, None, "FOREIGN_KEY"),
        ("ar_payments", 1): (1, 41, None), ("ar_payments", 2): (None, None, "FOREIGN_KEY"),
    }
    added = read_ledger(spark, root).ar_invoices.filter("invoice_id = 41").first()
    assert (added.status, added.tax_amount, added.is_deleted, added.created_at) == ("Unpaid", 0, False, STAMP)
    assert read_ledger(spark, root).ar_invoices.count() == 2


def test_records_of_wrong_types_are_refused_whole(spark):
    folder = new_run_dir(spark, "wrong")
    spark.createDataFrame([("1", "C")], "customer_id string, customer_code string").write.parquet(f"{folder}/customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_records(spark, folder)


def test_a_stopped_writer_is_taken_over(spark, monkeypatch):
    plain, root = new_run_dir(spark, "plain"), new_run_dir(spark, "store")
    write_ledger(make_ledger(spark, customers=[customer(1)], suppliers=[supplier(1)]), plain)
    publishing.create_store(spark, plain, root)

    def stop(*_):
        raise KeyboardInterrupt

    stopped = LedgerStore(spark, root, writer="stream")
    monkeypatch.setattr(stopped, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        stopped.publish()
    with pytest.raises(RuntimeError, match="successor"):
        LedgerStore(spark, root).publish()  # the writer may only be slow
    LedgerStore(spark, root, writer="stream").publish(info={"n": 1})
    stopped = LedgerStore(spark, root)
    monkeypatch.setattr(stopped, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        stopped.publish()
    monkeypatch.setattr("ledgerflow.sources.ledger_io.CLAIM_SECONDS", -1)
    LedgerStore(spark, root).publish(info={"n": 2})
    assert LedgerStore(spark, root).manifest()["info"] == {"n": 2}
