import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.model import SCHEMAS
from ledgerflow.operators import notices, quality
from tests.conftest import customer, invoice, make_ledger, payment, supplier

TODAY = dt.date(2026, 7, 27)


def test_reminders_escape_and_pay_by(spark):
    # A made-up customer name carrying markup, to check that it is escaped.
    row = list(customer(1, email="a@b.example"))
    row[2] = "<b>Acme & \"Sons\"</b> 'Ltd'"
    ledger = make_ledger(
        spark,
        customers=[tuple(row)],
        ar_invoices=[invoice(1, 1, "2026-06-01", "2026-07-01", 100, "<INV>"),
                     invoice(2, 1, "2026-07-01", TODAY.isoformat(), 100)],
    )
    rem = notices.overdue_reminders(ledger, TODAY).collect()
    assert [r.invoice_id for r in rem] == [1]
    assert rem[0].pay_by == dt.date(2026, 7, 30) and rem[0].email == "a@b.example"
    html = notices.render_reminders(notices.overdue_reminders(ledger, TODAY)).first().html
    assert "<b>" not in html and "&lt;b&gt;Acme &amp; &quot;Sons&quot;&lt;/b&gt; &#39;Ltd&#39;" in html
    assert "&lt;INV&gt;" in html and "2026-07-30" in html


def test_digest_lists_at_most_the_cap_and_counts_the_rest(spark):
    invoices = [invoice(i, 1, "2026-07-01", "2026-07-29", 10, f"P-{i:03d}") for i in range(1, 8)]
    ledger = make_ledger(spark, suppliers=[supplier(1)], ap_invoices=invoices,
                         ap_payments=[payment(1, 7, "2026-07-02", 10)])
    due = notices.due_soon(ledger, TODAY, 5)
    digest = notices.render_digest(due, max_lines=4).first()
    assert (digest.due_count, digest.listed_count, digest.omitted_count) == (6, 4, 2)
    assert digest.due_total == Decimal("60.00")
    assert digest.html.count("<tr><td>") == 4 and "P-001" in digest.html and "P-006" not in digest.html
    empty = notices.render_digest(notices.due_soon(ledger, dt.date(2027, 1, 1), 5)).first()
    assert (empty.due_count, empty.due_total, empty.listed_count) == (0, Decimal("0.00"), 0)


def test_each_injected_fault_is_reported(spark):
    bad_invoice = list(invoice(2, 9, "2026-02-01", "2026-01-01", -5, "N-1 "))
    bad_invoice[9] = "paid"
    ledger = make_ledger(
        spark,
        customers=[customer(1, limit=-1), customer(1, code="cust-001 ")],
        suppliers=[supplier(1)],
        ar_invoices=[invoice(1, 1, "2026-01-01", "2026-02-01", 10, "n-1"), tuple(bad_invoice)],
        ar_payments=[payment(1, 99, "2026-01-01", 5, method="Wire"), payment(1, 99, "2026-01-01", 5, method="Wire")],
    )
    found = {(r.table_name, r.row_id, r.rule, r.column_name) for r in quality.violations(ledger).collect()}
    expected = {
        ("customers", 1, "UNIQUE", "customer_id"), ("customers", 1, "UNIQUE", "customer_code"),
        ("customers", 1, "POSITIVE", "credit_limit"),
        ("ar_invoices", 1, "UNIQUE", "invoice_number"), ("ar_invoices", 2, "UNIQUE", "invoice_number"),
        ("ar_invoices", 2, "POSITIVE", "amount"), ("ar_invoices", 2, "POSITIVE", "total_amount"),
        ("ar_invoices", 2, "DOMAIN", "status"), ("ar_invoices", 2, "DUE_DATE", "due_date"),
        ("ar_invoices", 2, "FOREIGN_KEY", "customer_id"),
        ("ar_payments", 1, "UNIQUE", "payment_id"), ("ar_payments", 1, "UNIQUE", "payment_number"),
        ("ar_payments", 1, "DOMAIN", "payment_method"), ("ar_payments", 1, "FOREIGN_KEY", "invoice_id"),
    }
    assert found == expected
    clean = make_ledger(spark, customers=[customer(1)], suppliers=[supplier(1)],
                        ar_invoices=[invoice(1, 1, "2026-01-01", "2026-02-01", 10)],
                        ar_payments=[payment(1, 1, "2026-01-05", 10)])
    assert quality.violations(clean).count() == 0
