"""Typed reads and writes in several formats, and the versioned store."""

from collections import Counter

import pytest

from ledgerflow.model import TABLES
from ledgerflow.sources.ledger_io import (
    LedgerStore,
    SchemaMismatch,
    read_ledger,
    read_table,
    write_ledger,
    write_table,
)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_submissions_round_trip_through_text_formats(spark, data_dir, tmp_path, fmt):
    src = read_table(spark, f"{data_dir}/odd", "submissions")
    write_table(src, str(tmp_path / f"submissions.{fmt}"), fmt)
    back = read_table(spark, str(tmp_path), "submissions", fmt)
    assert back.schema == src.schema
    assert rows(back) == rows(src)


def test_ledger_round_trip_in_orc(spark, data_dir, tmp_path):
    ledger = read_ledger(spark, f"{data_dir}/odd")
    write_ledger(ledger, str(tmp_path), "orc")
    copy = read_ledger(spark, str(tmp_path), "orc")
    for name in TABLES:
        assert rows(copy.table(name)) == rows(ledger.table(name))


def test_type_mismatch_fails(spark, data_dir, tmp_path):
    bad = read_table(spark, f"{data_dir}/sf0.001", "customers").withColumn("credit_limit", spark_col("credit_limit").cast("double"))
    write_table(bad, str(tmp_path / "customers.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "customers")


def spark_col(name):
    from pyspark.sql import functions as F

    return F.col(name)


def test_unpublished_version_stays_invisible(spark, data_dir, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "store"))
    first = store.initialize(f"{data_dir}/sf0.001")

    ledger = store.read()
    failing = ledger.customers.limit(1)
    with pytest.raises(Exception):
        # The second table cannot be written (its columns do not match), so no
        # manifest is published.
        store.publish(replaced={"customers": failing, "suppliers": ledger.ar_invoices})
    assert store.committed_versions() == [first]
    assert rows(store.read().customers) == rows(ledger.customers)
