"""Table maintenance: appending rows with new ids and defaults, keyed updates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.model import AP, AR, SCHEMAS, Ledger
from ledgerflow.operators.lineage import cut, lookup_side

# Values a table fills in when a new row leaves the column out.
DEFAULTS = {
    "tax_amount": "0.00",
    "credit_limit": "0.00",
    "status": "Unpaid",
    "payment_method": "Bank Transfer",
    "is_deleted": False,
}


def apply_defaults(rows: DataFrame, table: str, now: dt.datetime) -> DataFrame:
    """Adds every absent column of ``table`` with its default (null when it has
    none) and the audit stamps, in the table's column order."""
    schema = SCHEMAS[table]
    stamp = F.lit(now).cast("timestamp_ntz")
    out = rows
    for field in schema.fields:
        if field.name in rows.columns:
            continue
        if field.name in ("created_at", "updated_at"):
            value = stamp
        elif field.name in DEFAULTS:
            value = F.lit(DEFAULTS[field.name])
        else:
            value = F.lit(None)
        out = out.withColumn(field.name, value.cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def assign_ids(rows: DataFrame, id_col: str, floors: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ids that continue each side's largest one in the given order.

    ``floors`` has one row per side (side, max_id); ``order`` must tell a side's
    rows apart.  Rows are sorted over range partitions and keep their place in
    them; only the partitions' row counts are added up in one task.
    """
    keys = ["side", *order]
    placed = cut(
        rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id())
    )
    # The upper bits of a place are its partition, the lower 33 bits the row's number there.
    part = F.shiftright("_place", 33)
    before = Window.partitionBy("side").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("side", part.alias("_part"))
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .join(F.broadcast(floors), "side")
        .select("side", "_part", (F.col("max_id") + F.col("_before") + 1 - F.col("_first")).alias("_shift"))
    )
    # At most one row per side and partition, so it is broadcast.
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(cut(starts)), ["side", "_part"])
        .withColumn(id_col, F.col("_place") + F.col("_shift"))
        .drop("_place", "_part", "_shift")
    )


def side_floors(ledger: Ledger, kind: str, id_col: str) -> DataFrame:
    """Largest existing id per side (0 for an empty table), one row per side."""
    out = None
    for side in (AR, AP):
        table = ledger.invoices(side) if kind == "invoices" else ledger.payments(side)
        f = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("max_id")).withColumn(
            "side", F.lit(side.name)
        )
        out = f if out is None else out.unionByName(f)
    return out


def changed_rows(table: DataFrame, changes: DataFrame, key: str, now: dt.datetime) -> DataFrame:
    """Keyed update: the rows of ``table`` that ``changes`` matches, as they are after it.

    Columns present in ``changes`` replace the stored values (a null change keeps
    the stored value) and every row is stamped ``updated_at = now``."""
    changed_cols = [c for c in changes.columns if c != key]
    renamed = lookup_side(changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in changed_cols]))
    out = table.join(renamed, key)
    for c in changed_cols:
        out = out.withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
    return out.withColumn("updated_at", F.lit(now).cast("timestamp_ntz")).select(*table.columns)


def latest_changes(updates: DataFrame) -> DataFrame:
    """Per (side, invoice_id): the last non-null value of each field in
    (changed_at, update_id) order, or null when no record sets it."""
    def last(field: str) -> F.Column:
        return F.max(
            F.when(
                F.col(field).isNotNull(),
                F.struct("changed_at", "update_id", F.col(field).alias("v")),
            )
        )

    return (
        updates.withColumn("side", F.upper("side"))
        .groupBy("side", "invoice_id")
        .agg(
            last("new_status").alias("status"),
            last("new_description").alias("description"),
            last("set_deleted").alias("is_deleted"),
        )
    )


def apply_invoice_changes(
    ledger: Ledger, latest: DataFrame, now: dt.datetime
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merges change states into both invoice tables.

    Returns each table's changed rows and one row per matched invoice: side,
    invoice_id, status, description, is_deleted and updated_at.
    """
    tables, touched = {}, None
    for side in (AR, AP):
        changes = latest.filter(F.col("side") == side.name).select(
            "invoice_id",
            F.col("status.v").alias("status"),
            F.col("description.v").alias("description"),
            F.col("is_deleted.v").alias("is_deleted"),
        )
        merged = changed_rows(ledger.invoices(side), changes, "invoice_id", now)
        tables[side.invoices] = merged
        hit = merged.select(
            F.lit(side.name).alias("side"),
            "invoice_id",
            "status",
            "description",
            "is_deleted",
            "updated_at",
        )
        touched = hit if touched is None else touched.unionByName(hit)
    return tables, touched


def set_status(invoices: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """The touched invoices with ``status_after`` as their status, stamped."""
    return changed_rows(
        invoices, changes.select("invoice_id", F.col("status_after").alias("status")), "invoice_id", now
    )
