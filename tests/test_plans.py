"""Plan properties: work stays in the JVM, filters reach the scan, no cartesian products."""

import datetime as dt
import inspect
import re

import pytest

from ledgerflow.operators import collections
from ledgerflow.plans import jobs
from tests.conftest import customer, invoice, make_ledger, payment


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ALL_JOBS = sorted(
    name for name, fn in vars(jobs).items()
    if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"]
)
# Exact tax on typed-in text is the one step that runs as a vectorised pandas UDF.
PANDAS_UDF_JOBS = {"intake_duplicates", "intake_totals", "intake_accepted_rows", "intake_rejected"}


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_row_python_and_no_cartesian(spark, data_dir, name):
    plan = physical(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan
    if name not in PANDAS_UDF_JOBS:
        assert "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_date_filters_reach_the_scan(spark, data_dir):
    df = jobs.ar_aging_as_of(spark, f"{data_dir}/sf0.001")
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    assert "LessThanOrEqual(invoice_date" in plan and "LessThanOrEqual(payment_date" in plan
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not any("description" in s or "email" in s for s in schemas)


def test_payments_are_shuffled_once_for_the_paid_totals(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = physical(jobs.ar_aging(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "32MB")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    payment_branch = [line for line in plan.split("\n") if "Exchange hashpartitioning(invoice_id" in line]
    assert len(payment_branch) == 2  # one for payments, one for invoices


def test_bucket_migration_gives_more_tasks_to_more_invoices(spark, monkeypatch):
    monkeypatch.setattr(collections, "ROWS_A_TASK", 2)
    ledger = make_ledger(
        spark,
        customers=[customer(1)],
        ar_invoices=[invoice(n, 1, "2026-01-10", "2026-02-10", 100) for n in range(1, 8)],
        ar_payments=[payment(n, n, "2026-03-05", 100) for n in range(1, 6)],
    )
    moves = collections.bucket_migration(ledger, dt.date(2026, 2, 1), dt.date(2026, 3, 1))
    plan = moves._jdf.queryExecution().executedPlan().toString()
    # 12 rows; the sums of payments are as many as the invoices, so they are not broadcast.
    assert len(re.findall(r"Exchange hashpartitioning\(invoice_id#\d+L?, 7\)", plan)) == 2 and "SortMergeJoin" in plan
    found = {(r.month_end.month, r.from_bucket, r.to_bucket): r.invoice_count for r in moves.collect()}
    assert found == {(2, "Current", "1-30 Days"): 7, (3, "1-30 Days", "Paid"): 5, (3, "1-30 Days", "31-60 Days"): 2}
