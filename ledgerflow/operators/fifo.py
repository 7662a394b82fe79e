"""Ordered positions and running totals that stay parallel under skew.

A window over all of a partner's invoices sorts them in one task, and one
partner may hold a large share of all invoices.  Running totals are therefore
taken in two levels: inside small slices (for invoices: one partner and one
invoice date), and across the slices of a partition, which number at most one
per slice key (one per calendar day for invoices).  Adding the slice offsets
gives exactly the single-window result, because the order sorts whole slices
before the rows inside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.model import TOTAL
from ledgerflow.operators.lineage import lookup_side


def ordered_running(
    df: DataFrame,
    partition: Sequence[str],
    slices: Sequence[str],
    ties: Sequence[str],
    value: str | None = None,
    position: str = "position",
) -> DataFrame:
    """Adds ``position`` (1, 2, ... within ``partition`` in order ``slices + ties``)
    and, when ``value`` is given, ``running_before`` and ``running_after``: the sum
    of ``value`` over the earlier rows, without and with the row itself."""
    part, sl = list(partition), list(slices)
    w_in = (
        Window.partitionBy(*part, *sl)
        .orderBy(*ties)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    inner = df.withColumn("_n_in", F.count(F.lit(1)).over(w_in))
    aggs = [F.max("_n_in").alias("_n_slice")]
    if value is not None:
        inner = inner.withColumn("_s_in", F.sum(value).over(w_in).cast(TOTAL))
        aggs.append(F.sum(value).cast(TOTAL).alias("_s_slice"))
    slice_rows = inner.groupBy(*part, *sl).agg(*aggs)
    w_slices = (
        Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))
    ).orderBy(*sl).rowsBetween(Window.unboundedPreceding, -1)
    off_cols = [F.coalesce(F.sum("_n_slice").over(w_slices), F.lit(0)).alias("_n_off")]
    if value is not None:
        off_cols.append(
            F.coalesce(F.sum("_s_slice").over(w_slices), F.lit(0)).cast(TOTAL).alias("_s_off")
        )
    offsets = slice_rows.select(*part, *sl, *off_cols)
    out = inner.join(offsets, [*part, *sl], "inner").withColumn(
        position, (F.col("_n_off") + F.col("_n_in")).cast("long")
    )
    if value is not None:
        out = out.withColumn("running_after", (F.col("_s_off") + F.col("_s_in")).cast(TOTAL))
        out = out.withColumn(
            "running_before", (F.col("running_after") - F.col(value)).cast(TOTAL)
        )
        out = out.drop("_s_in", "_s_off")
    return out.drop("_n_in", "_n_off")


def fifo_running(df: DataFrame, partner: str, value: str = "remaining_amount") -> DataFrame:
    """FIFO order of a partner's invoices (invoice_date, then invoice_id): adds
    ``fifo_position``, ``balance_before`` and ``balance_after`` of ``value``."""
    return (
        ordered_running(df, [partner], ["invoice_date"], ["invoice_id"], value, "fifo_position")
        .withColumn("fifo_position", F.col("fifo_position").cast("int"))
        .withColumnRenamed("running_before", "balance_before")
        .withColumnRenamed("running_after", "balance_after")
    )


def overlap_slices(
    items: DataFrame,
    slices: DataFrame,
    partner: str,
) -> DataFrame:
    """Cuts laid-out items by laid-out slices of the same partner.

    ``items`` carry ``[balance_before, balance_after)`` on the partner's line,
    ``slices`` carry ``[slice_lo, slice_hi)``; both partition the start of the
    line without gaps.  One row per item and slice with a positive overlap:
    ``allocated`` is the overlap, ``remaining_before`` what the item still held
    when the slice began, ``slice_balance_before`` how much of the slice earlier
    items took.  Only the partner's items that start before its last slice end
    are joined, so untouched invoices never reach the join.
    """
    reach = lookup_side(
        slices.groupBy(partner).agg(F.max("slice_hi").alias("_reach")), materialize=False
    )
    touched = items.join(reach, partner, "inner").filter(F.col("balance_before") < F.col("_reach"))
    cut = lookup_side(slices.withColumnRenamed(partner, "_slice_partner"), materialize=False)
    cond = (
        (F.col(partner) == F.col("_slice_partner"))
        & (F.col("balance_before") < F.col("slice_hi"))
        & (F.col("balance_after") > F.col("slice_lo"))
    )
    joined = touched.join(cut, cond, "inner").drop("_slice_partner")
    start = F.greatest(F.col("balance_before"), F.col("slice_lo"))
    end = F.least(F.col("balance_after"), F.col("slice_hi"))
    return (
        joined.withColumn("allocated", (end - start).cast("decimal(18,2)"))
        .withColumn("remaining_before", (F.col("balance_after") - start).cast("decimal(18,2)"))
        .withColumn("slice_balance_before", (start - F.col("slice_lo")).cast(TOTAL))
        .drop("_reach")
    )
