import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ledgerflow.model import TABLES
from ledgerflow.plans import publishing

NOW = dt.datetime(2026, 6, 30, 18, 0)


@pytest.fixture(scope="module")
def split_copy(data_dir, tmp_path_factory):
    """The small tables, with each streamed input split into three files."""
    src = f"{data_dir}/sf0.001"
    dst = tmp_path_factory.mktemp("ledger")
    for name in TABLES:
        if name != "ar_payments":
            pq.write_table(pq.read_table(f"{src}/{name}.parquet"), dst / f"{name}.parquet")
    for name, order in (("submissions", "submission_id"), ("netting_requests", "request_id"),
                        ("invoice_updates", "update_id"), ("ar_payments", None)):
        table = pq.read_table(f"{src}/{name}.parquet")
        if order:
            table = table.sort_by(order)
        folder = dst / f"{name}.parquet"
        folder.mkdir()
        step = -(-table.num_rows // 3)
        for part in range(3):
            path = folder / f"part-{part}.parquet"
            pq.write_table(table.slice(part * step, step), path)
            # Files arrive in id order: the stream sees them by modification time.
            os.utime(path, (1_700_000_000 + part * 60, 1_700_000_000 + part * 60))
    return str(dst)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_roundtrip_is_identical(spark, data_dir):
    result = publishing.ledger_roundtrip(spark, f"{data_dir}/odd").collect()
    assert len(result) == 6 and all(r.identical and r.rows_read == r.rows_written for r in result)
