"""Every job with reference SQL equals it, on the small scale and on odd rows."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from ledgerflow.plans import jobs
from ledgerflow.plans.reference_sql import reference_queries

TABLES = ["customers", "suppliers", "ar_invoices", "ap_invoices", "ar_payments", "ap_payments",
          "submissions", "netting_requests", "invoice_updates"]

LAZY_JOBS = {name: getattr(jobs, name) for name in reference_queries() if hasattr(jobs, name)}
LAZY_JOBS["netting_all_pairs"] = jobs.netting_all_pairs_amounts
LAZY_JOBS["intake_accepted"] = jobs.intake_accepted_rows


def _norm(row):
    return tuple(v.normalize() if isinstance(v, Decimal) else float(f"{v:.10g}") if isinstance(v, float) else v for v in row)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(LAZY_JOBS))
def test_job_equals_reference_sql(spark, folder, duck, name):
    got = Counter(_norm(r) for r in LAZY_JOBS[name](spark, folder).collect())
    expected = Counter(_norm(r) for r in duck.execute(reference_queries()[name]).fetchall())
    assert got == expected
