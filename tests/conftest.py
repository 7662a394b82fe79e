import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from ledgerflow.model import SCHEMAS, Ledger
from ledgerflow.plans.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "ledgerflow-tests", shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="ledgerflow-ckpt-"))
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


STAMP = dt.datetime(2026, 1, 1, 0, 0, 0)


def D(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def customer(cid, code=None, tax="0100000001", deleted=False, limit=0, email=None):
    return (cid, code or f"CUST-{cid:03d}", f"Customer {cid}", None, email, None, None, tax,
            D(limit), deleted, STAMP, STAMP)


def supplier(sid, code=None, tax="0100000001", deleted=False):
    return (sid, code or f"SUPP-{sid:03d}", f"Supplier {sid}", None, None, None, None, tax,
            deleted, STAMP, STAMP)


def invoice(iid, partner, issued, due, total, number=None, deleted=False, status="Unpaid"):
    return (iid, number or f"N-{iid}", partner, dt.date.fromisoformat(issued),
            dt.date.fromisoformat(due), D(total), D(0), D(total), None, status, deleted, STAMP, STAMP)


def payment(pid, iid, paid_on, amount, deleted=False, method="Bank Transfer", ref=None):
    return (pid, f"P-{pid}", iid, dt.date.fromisoformat(paid_on), D(amount), method, ref, deleted,
            STAMP, STAMP)


def make_ledger(spark, customers=(), suppliers=(), ar_invoices=(), ap_invoices=(),
                ar_payments=(), ap_payments=()) -> Ledger:
    given = dict(customers=customers, suppliers=suppliers, ar_invoices=ar_invoices,
                 ap_invoices=ap_invoices, ar_payments=ar_payments, ap_payments=ap_payments)
    return Ledger(**{k: spark.createDataFrame(list(v), SCHEMAS[k]) for k, v in given.items()})
