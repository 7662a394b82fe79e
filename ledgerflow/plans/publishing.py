"""Jobs that change the ledger.

Each run starts a fresh :class:`~ledgerflow.sources.ledger_io.LedgerStore`
under the session's shared checkpoint folder whose first version points at
the input location (nothing is copied), computes the change from that one
snapshot, writes the changed tables and side tables, and publishes the next
version with a single manifest rename.  A failed run leaves no manifest, so
readers keep seeing the previous version.  The returned DataFrame is read
back from the published version, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.model import AP, AR, SCHEMAS, SIDES, TABLES, Ledger, empty_ledger
from ledgerflow.operators.lineage import cut
from ledgerflow.operators import intake, loading, maintenance, netting, settlement
from ledgerflow.operators.aging import aging, of_partner
from ledgerflow.plans.jobs import RUN_STAMP, VALUATION_DATE
from ledgerflow.plans.workspace import new_run_dir
from ledgerflow.sources.ledger_io import LedgerStore, read_records, read_table


def create_store(spark: SparkSession, location: str, root: str) -> LedgerStore:
    """A store at ``root`` whose first version is the plain ledger at ``location``.

    Jobs given ``root`` as their location read its latest version and publish
    the next one there, so one job goes on from the result of another.
    """
    store = LedgerStore(spark, root)
    store.initialize(location)
    return store


def open_store(spark: SparkSession, location: str, job: str) -> LedgerStore:
    """The store at ``location``, or a new one in a folder of its own for a plain ledger."""
    store = LedgerStore(spark, location)
    if store.latest() is not None:
        return store
    return create_store(spark, location, new_run_dir(spark, job))


def _netting_changes(
    ledger: Ledger, run: netting.NettingRun, now: dt.datetime, order: list[str], floors: DataFrame | None = None
) -> tuple[dict[str, DataFrame], dict[str, DataFrame], DataFrame]:
    """New payment rows (with ids) and changed invoice rows of a netting run.

    ``floors`` (side, max_id) overrides the largest payment ids taken from the ledger."""
    run = netting.NettingRun(
        outcomes=run.outcomes,
        ar_allocations=cut(run.ar_allocations),
        ap_allocations=cut(run.ap_allocations),
    )
    payments = netting.netting_payments(ledger, run, order[0])
    floors = maintenance.side_floors(ledger, "payments", "payment_id") if floors is None else floors
    numbered = maintenance.assign_ids(
        payments, "payment_id", floors, [order[0], "invoice_date", "invoice_id"]
    )
    appended, changed = {}, {}
    changes = netting.status_changes(run)
    for side in (AR, AP):
        rows = numbered.filter(F.col("side") == side.name).drop("side", order[0], "invoice_date")
        appended[side.payments] = maintenance.apply_defaults(rows, side.payments, now)
        side_changes = changes.filter(F.col("side") == side.name)
        changed[side.invoices] = maintenance.set_status(ledger.invoices(side), side_changes, now)
    new_payments = numbered.withColumn("is_deleted", F.lit(False)).withColumn(
        "created_at", F.lit(now).cast("timestamp_ntz")
    ).withColumn("updated_at", F.lit(now).cast("timestamp_ntz"))
    return appended, changed, new_payments


def netting_requests_batch(
    spark: SparkSession,
    location: str,
    run_date: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
    inputs: str | None = None,
) -> DataFrame:
    """Executes the stored netting requests in order and publishes the new ledger:
    netting payments appended, touched invoices' status and stamp updated.
    Returns one outcome row per request.  ``inputs`` is the folder of the
    requests, if it is not the ledger's."""
    store = open_store(spark, location, "netting_requests_batch")
    ledger = store.read()
    requests = read_table(spark, inputs or location, "netting_requests")
    run = netting.run_requests(ledger, requests, run_date)
    outcomes = run.outcomes
    appended, changed, new_payments = _netting_changes(ledger, run, now, ["request_id"])
    store.publish(
        changed=changed,
        appended=appended,
        extra={"netting_outcomes": outcomes, "netting_new_payments": new_payments},
        info={"job": "netting_requests_batch", "run_date": run_date.isoformat()},
    )
    return store.read_extra("netting_outcomes")


def netting_status(
    spark: SparkSession,
    location: str,
    run_date: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """Nets the stored requests and returns, for every invoice they touch, its status
    before and after.  The payments are published with the statuses."""
    store = open_store(spark, location, "netting_status")
    ledger = store.read()
    run = netting.run_requests(ledger, read_table(spark, location, "netting_requests"), run_date)
    appended, changed, _ = _netting_changes(ledger, run, now, ["request_id"])
    store.publish(
        changed=changed, appended=appended, extra={"status_changes": netting.status_changes(run)}, info={"job": "netting_status"}
    )
    return store.read_extra("status_changes")


def append_payments(
    spark: SparkSession,
    location: str,
    run_date: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """The payment rows a netting batch appends, with their new ids and defaults."""
    store = open_store(spark, location, "append_payments")
    ledger = store.read()
    run = netting.run_requests(ledger, read_table(spark, location, "netting_requests"), run_date)
    appended, changed, new_payments = _netting_changes(ledger, run, now, ["request_id"])
    store.publish(appended=appended, changed=changed, extra={"netting_new_payments": new_payments})
    return store.read_extra("netting_new_payments").select(
        "side", "payment_id", "payment_number", "invoice_id", "payment_date", "amount_paid",
        "payment_method", "reference_number", "is_deleted", "created_at", "updated_at",
    )


def _single_request(
    spark: SparkSession, customer_code: str, supplier_code: str, netting_date: dt.date | None
) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("request_id", T.LongType()),
            T.StructField("customer_code", T.StringType()),
            T.StructField("supplier_code", T.StringType()),
            T.StructField("netting_date", T.DateType()),
        ]
    )
    return spark.createDataFrame([(1, customer_code, supplier_code, netting_date)], schema)


# Default pair of the single-pair jobs: the largest customer and supplier, one company.
PAIR = ("CUST-00000001", "SUPP-00000001")

_PAIR_COLUMNS = ["side", "invoice_id", "payment_number", "payment_date", "amount_paid", "reference_number"]


def net_pair(
    store: LedgerStore,
    customer_code: str,
    supplier_code: str,
    netting_date: dt.date | None,
    run_date: dt.date,
    now: dt.datetime,
) -> DataFrame | None:
    """Nets one named pair on the store's latest ledger and publishes the result.

    Raises :class:`~ledgerflow.operators.netting.NettingRefused` for an
    ineligible pair, writing nothing; returns None when there is nothing to net.
    """
    ledger = store.read()
    request = _single_request(store.spark, customer_code, supplier_code, netting_date)
    run = netting.run_requests(ledger, request, run_date)
    outcome = run.outcomes
    decided = outcome.first()
    if decided.outcome in (netting.PARTNER_NOT_FOUND, netting.TAX_CODE_MISMATCH):
        raise netting.NettingRefused(decided.outcome)
    if decided.outcome == netting.NOTHING_TO_NET:
        return None
    appended, changed, new_payments = _netting_changes(ledger, run, now, ["request_id"])
    store.publish(
        changed=changed,
        appended=appended,
        extra={"netting_new_payments": new_payments, "netting_outcomes": outcome},
    )
    return store.read_extra("netting_new_payments")


def netting_single_pair(
    spark: SparkSession,
    location: str,
    customer_code: str = PAIR[0],
    supplier_code: str = PAIR[1],
    netting_date: dt.date | None = None,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """Nets one named customer against one named supplier and returns the new
    netting payments; refuses an ineligible pair by raising."""
    store = open_store(spark, location, "netting_single_pair")
    paid = net_pair(store, customer_code, supplier_code, netting_date, now.date(), now)
    if paid is None:
        return spark.createDataFrame([], _pair_schema())
    return paid.select(*_PAIR_COLUMNS)


def _pair_schema() -> T.StructType:
    pay = SCHEMAS["ar_payments"]
    return T.StructType(
        [T.StructField("side", T.StringType())]
        + [pay[c] for c in ("invoice_id", "payment_number", "payment_date", "amount_paid", "reference_number")]
    )


def netting_before_after(
    spark: SparkSession,
    location: str,
    customer_code: str = PAIR[0],
    supplier_code: str = PAIR[1],
    netting_date: dt.date | None = None,
    today: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """Balance, bucket and stored status of both partners' invoices before and
    after netting the pair."""
    from ledgerflow.functions.keys import code_key

    store = open_store(spark, location, "netting_before_after")
    before = store.read()
    net_pair(store, customer_code, supplier_code, netting_date, now.date(), now)
    after = store.read()
    parts = []
    for side, code in ((AR, customer_code), (AP, supplier_code)):
        b = aging(of_partner(before, side, code), side, today).filter(code_key(side.partner_code) == code_key(F.lit(code)))
        a = aging(of_partner(after, side, code), side, today).select(
            "invoice_id",
            F.col("remaining_amount").alias("remaining_after"),
            F.col("aging_bucket").alias("bucket_after"),
            F.col("status").alias("status_after"),
        )
        parts.append(
            b.join(a, "invoice_id", "left").select(
                F.lit(side.name).alias("side"),
                "invoice_id",
                "invoice_number",
                F.col("remaining_amount").alias("remaining_before"),
                "remaining_after",
                F.col("aging_bucket").alias("bucket_before"),
                "bucket_after",
                F.col("status").alias("status_before"),
                "status_after",
            )
        )
    return parts[0].unionByName(parts[1])


def netting_all_pairs(
    spark: SparkSession,
    location: str,
    netting_date: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """Nets every pair sharing a tax code in one job and publishes the new ledger.
    Returns the amount netted per pair."""
    store = open_store(spark, location, "netting_all_pairs")
    ledger = store.read()
    pieces = netting.all_pairs_pieces(ledger)
    run = netting.all_pairs_run(ledger, pieces, netting_date)
    appended, changed, new_payments = _netting_changes(ledger, run, now, ["pair_order"])
    store.publish(
        changed=changed,
        appended=appended,
        extra={"netting_pairs": pieces, "netting_new_payments": new_payments},
    )
    return store.read_extra("netting_pairs").select(
        "customer_id", "supplier_id", "tax_key", "netted_amount"
    )


def intake_accepted(
    spark: SparkSession,
    location: str,
    now: dt.datetime = RUN_STAMP,
    inputs: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Validates the stored submissions, appends the accepted ones as invoices and
    publishes them together with the rejects.  Returns the accepted rows.
    ``inputs`` is the folder of the submissions, if it is not the ledger's, and
    ``fmt`` their format: parquet, csv or json."""
    store = open_store(spark, location, "intake_accepted")
    ledger = store.read()
    decided = cut(intake.decide(ledger, read_table(spark, inputs or location, "submissions", fmt)))
    accepted = intake.accepted_invoices(ledger, decided, now)
    store.publish(
        appended={
            side.invoices: intake.as_invoice_rows(accepted, side.name) for side in (AR, AP)
        },
        extra={"intake_accepted": accepted, "intake_rejected": intake.corrections(decided)},
    )
    return store.read_extra("intake_accepted")


def intake_corrections(spark: SparkSession, location: str, now: dt.datetime = RUN_STAMP) -> DataFrame:
    """Loads the stored submissions and returns the rejected ones as they were typed,
    each with its reason and the later submission that put it right."""
    store = open_store(spark, location, "intake_corrections")
    intake_accepted(spark, store.root, now, location)
    return store.read_extra("intake_rejected")


def update_touch(
    spark: SparkSession, location: str, now: dt.datetime = RUN_STAMP, inputs: str | None = None
) -> DataFrame:
    """Applies the stored invoice change records to both invoice tables, stamping
    every matched row, and publishes them.  Returns the matched rows.  ``inputs``
    is the folder of the change records, if it is not the ledger's."""
    store = open_store(spark, location, "update_touch")
    ledger = store.read()
    updates = read_table(spark, inputs or location, "invoice_updates")
    latest = maintenance.latest_changes(updates)
    tables, touched = maintenance.apply_invoice_changes(ledger, latest, now)
    store.publish(changed=tables, extra={"invoice_changes": touched})
    return store.read_extra("invoice_changes")


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``a`` and ``b`` (one shuffle)."""
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(
        b.select(*cols, F.lit(-1).alias("_side"))
    )
    return tagged.groupBy(*cols).agg(F.sum("_side").alias("_surplus")).filter(F.col("_surplus") != 0)


def ledger_roundtrip(spark: SparkSession, location: str) -> DataFrame:
    """Copies the six tables (read with their declared schemas, failing on a type
    mismatch) to a new location published only once all six are written, reads
    the copy back and checks it equals the source as a multiset of rows."""
    copy = LedgerStore(spark, new_run_dir(spark, "ledger_roundtrip"))
    copy.initialize(location)
    ledger = copy.read()
    copy.publish(replaced=dict(ledger.items()), info={"copied_from": location})
    copied = copy.read()
    rows = []
    for name in TABLES:
        a, b = ledger.table(name), copied.table(name)
        read, written = a.count(), b.count()
        identical = read == written and multiset_difference(a, b).isEmpty()
        rows.append((name, read, written, identical))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_written bigint, identical boolean"
    )


def supplier_payment_run(
    spark: SparkSession,
    location: str,
    pay_date: dt.date = VALUATION_DATE,
    days: int = 5,
    budget: Decimal | None = None,
    now: dt.datetime = RUN_STAMP,
) -> DataFrame:
    """Pays the purchase invoices that are overdue or due within ``days`` days, within
    the budget, and publishes the payments and the invoices' new status."""
    store = open_store(spark, location, "supplier_payment_run")
    ledger = store.read()
    paid = cut(settlement.due_payments(ledger, pay_date, days, budget))
    rows = paid.drop("supplier_id", "status_after").withColumn(
        "payment_number", F.concat(F.lit("PAY-AP-RUN-"), F.col("payment_id").cast("string"))
    )
    store.publish(
        appended={AP.payments: maintenance.apply_defaults(rows, AP.payments, now)},
        changed={AP.invoices: maintenance.set_status(ledger.ap_invoices, paid, now)},
        extra={"payment_run": paid},
    )
    return store.read_extra("payment_run")


def apply_receipts(spark: SparkSession, location: str, now: dt.datetime = RUN_STAMP) -> DataFrame:
    """Settles sales invoices anew, oldest first, with the money each customer paid.

    The published ledger has one payment per receipt and invoice in place of the
    stored ones; money that found no invoice is kept per customer in
    ``unused_receipts``.
    """
    store = open_store(spark, location, "apply_receipts")
    ledger = store.read()
    applied = cut(settlement.apply_receipts(ledger, settlement.received_money(ledger)))
    settled = applied.filter("invoice_id IS NOT NULL").withColumn("side", F.lit(AR.name))
    floors = spark.range(1).select(F.lit(AR.name).alias("side"), F.lit(0).cast("long").alias("max_id"))
    numbered = maintenance.assign_ids(settled, "payment_id", floors, ["applied_on", "receipt_id", "invoice_id"])
    rows = numbered.select(
        "payment_id", F.concat(F.lit("PAY-AR-RCPT-"), F.col("payment_id").cast("string")).alias("payment_number"),
        "invoice_id", F.col("applied_on").alias("payment_date"), F.col("allocated").alias("amount_paid"),
    )
    unused = applied.filter("invoice_id IS NULL").groupBy("customer_id").agg(F.sum("allocated").alias("unused"))
    store.publish(
        replaced={AR.payments: maintenance.apply_defaults(rows, AR.payments, now)},
        extra={"applied_receipts": applied, "unused_receipts": unused},
    )
    return store.read_extra("applied_receipts")


def ledger_import(
    spark: SparkSession, location: str, now: dt.datetime = RUN_STAMP, target: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Loads an exported ledger into a new, empty store (at ``target``, if given).

    Accepted rows get ids from 1 on; each table's refused rows are published in
    full, with their reason, as the side table ``refused_{table}``.  Returns
    what became of every row.
    """
    store = LedgerStore(spark, target or new_run_dir(spark, "ledger_import"))
    if store.latest() is not None:
        raise FileExistsError(f"{store.root} already holds a ledger")
    nothing = empty_ledger(spark)
    given = {name: nothing.table(name) for name in TABLES} | read_records(spark, location, fmt)
    loaded = loading.load_records(nothing, given, now)
    store.publish(replaced=loaded.accepted, extra=_load_report(loaded), info={"imported_from": location})
    return store.read_extra("loaded_rows")


def append_records(
    spark: SparkSession, location: str, records: str, now: dt.datetime = RUN_STAMP, fmt: str = "parquet"
) -> DataFrame:
    """Appends partners, invoices and payments to a ledger under its constraints.

    ``records`` is a folder with any of the six tables.  References mean rows of
    the same folder where it has the parents' table, else rows of the ledger.
    Returns what became of every row; refused ones are kept as by :func:`ledger_import`.
    """
    store = open_store(spark, location, "append_records")
    loaded = loading.load_records(store.read(), read_records(spark, records, fmt), now)
    store.publish(appended=loaded.accepted, extra=_load_report(loaded), info={"appended_from": records})
    return store.read_extra("loaded_rows")


def _load_report(loaded: loading.Load) -> dict[str, DataFrame]:
    return {"loaded_rows": loaded.decisions} | {f"refused_{name}": rows for name, rows in loaded.refused.items()}


def daily_close(
    spark: SparkSession,
    location: str,
    run_date: dt.date = VALUATION_DATE,
    now: dt.datetime = RUN_STAMP,
    inputs: str | None = None,
    target: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The day's work in one go: loads invoice forms, merges changes, nets companies,
    and returns both agings of the resulting ledger.

    ``location`` is a plain ledger, closed into a new store at ``target``, or a
    store, which gets one new version.  The steps work in a store of their own,
    so a close that fails leaves the ledger as it was and can be run again.
    ``inputs`` is the folder of the day's inputs, by default ``location``;
    submissions may be in any ``fmt``.
    """
    inputs = inputs or location
    steps = new_run_dir(spark, "daily_close_steps")
    store = LedgerStore(spark, location)
    if store.latest() is None:
        create_store(spark, location, steps)
        store = LedgerStore(spark, target or new_run_dir(spark, "daily_close"))
        if store.latest() is not None:
            raise FileExistsError(f"{store.root} already holds a ledger")
    else:
        store.read()
        LedgerStore(spark, steps).adopt(store)
    intake_accepted(spark, steps, now, inputs, fmt)
    update_touch(spark, steps, now, inputs)
    netting_requests_batch(spark, steps, run_date, now, inputs)
    store.adopt(LedgerStore(spark, steps), {"job": "daily_close", "run_date": run_date.isoformat()})
    ledger = store.read()
    agings = [
        aging(ledger, side, run_date).select(
            F.lit(side.name).alias("side"), "invoice_id", "invoice_number", F.col(side.partner_id).alias("partner_id"), "due_date",
            "invoice_amount", "paid_amount", "remaining_amount", "overdue_days", "aging_bucket", "status",
        )
        for side in SIDES
    ]
    return agings[0].unionByName(agings[1])
