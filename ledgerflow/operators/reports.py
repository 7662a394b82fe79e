"""Reports over the aging results: summaries, exposure, positions and histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import date_lit
from ledgerflow.functions.keys import code_key, is_blank
from ledgerflow.model import AP, AR, MONEY, OVERDUE_BUCKETS, SIDES, TOTAL, Ledger, Side
from ledgerflow.operators.aging import aging, aging_as_of_rows, live, unique_payments
from ledgerflow.operators.balances import open_balance



def _zero() -> F.Column:
    return F.lit(0).cast(TOTAL)


def _side_aging(ledger: Ledger, today: dt.date) -> DataFrame:
    """Both live aging results in one frame with side and partner_id."""
    parts = []
    for side in SIDES:
        parts.append(
            aging(ledger, side, today).select(
                F.lit(side.name).alias("side"),
                F.col(side.partner_id).alias("partner_id"),
                *[c for c in ("invoice_id", "invoice_number", "invoice_amount", "paid_amount",
                              "remaining_amount", "overdue_days", "aging_bucket", "status")],
            )
        )
    return parts[0].unionByName(parts[1])


def status_mismatch(ledger: Ledger, today: dt.date) -> DataFrame:
    """Invoices whose stored status disagrees with their payments."""
    expected = (
        F.when(F.col("remaining_amount") <= 0, F.lit("Paid"))
        .when(F.col("paid_amount") == 0, F.lit("Unpaid"))
        .otherwise(F.lit("Partially Paid"))
    )
    return (
        _side_aging(ledger, today)
        .withColumn("expected_status", expected)
        .filter(~F.col("status").eqNullSafe(F.col("expected_status")))
        .select("side", "invoice_id", "status", "expected_status", "remaining_amount")
    )


def overpaid_invoices(ledger: Ledger, today: dt.date) -> DataFrame:
    """Invoices paid beyond their total, with the excess."""
    return (
        _side_aging(ledger, today)
        .filter(F.col("remaining_amount") < 0)
        .select(
            "side",
            "invoice_id",
            "invoice_number",
            "partner_id",
            "invoice_amount",
            "paid_amount",
            (-F.col("remaining_amount")).cast(MONEY).alias("overpaid"),
        )
    )


_BUCKET_COLUMNS = {
    "Current": "current_total",
    "1-30 Days": "d1_30_total",
    "31-60 Days": "d31_60_total",
    "61-90 Days": "d61_90_total",
    "90+ Days": "d90_plus_total",
}


def aging_summary(ledger: Ledger, side: Side, report_date: dt.date) -> DataFrame:
    """Partner-by-bucket open balances as of a date (pivot of the report)."""
    rows = aging_as_of_rows(ledger, side, report_date)
    sums = [
        F.coalesce(
            F.sum(F.when(F.col("aging_bucket") == bucket, F.col("remaining_amount"))), _zero()
        ).cast(TOTAL).alias(name)
        for bucket, name in _BUCKET_COLUMNS.items()
    ]
    out = rows.groupBy(side.partner_id, side.partner_code).agg(
        F.count(F.lit(1)).alias("invoice_count"), *sums
    )
    total = sum((F.col(n) for n in _BUCKET_COLUMNS.values()), _zero())
    return out.withColumn("open_total", total.cast(TOTAL))


def bucket_totals(ledger: Ledger, today: dt.date) -> DataFrame:
    """Ledger-wide count and balance per side and bucket."""
    return _side_aging(ledger, today).groupBy("side", "aging_bucket").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("remaining_amount").cast(TOTAL).alias("remaining_total"),
    )


def credit_limit_exposure(ledger: Ledger, today: dt.date) -> DataFrame:
    """Open and overdue receivables of each customer against its credit limit."""
    overdue = (
        aging(ledger, AR, today)
        .filter(F.col("overdue_days") > 0)
        .groupBy("customer_id")
        .agg(F.sum("remaining_amount").cast(TOTAL).alias("overdue_balance"))
    )
    limits = live(ledger.customers).select("customer_id", "credit_limit")
    return (
        open_balance(ledger, AR)
        .join(limits, "customer_id", "inner")
        .join(overdue, "customer_id", "left")
        .filter((F.col("credit_limit") > 0) | (F.col("open_balance") > 0))
        .select(
            "customer_id",
            "customer_code",
            "credit_limit",
            "open_balance",
            F.coalesce("overdue_balance", _zero()).cast(TOTAL).alias("overdue_balance"),
            (F.col("credit_limit") - F.col("open_balance")).cast(TOTAL).alias("headroom"),
            (F.col("open_balance") > F.col("credit_limit")).alias("over_limit"),
        )
    )


def net_position_by_tax_code(ledger: Ledger) -> DataFrame:
    """Receivable minus payable of every company that is both customer and supplier."""
    def per_key(side: Side, count_name: str, sum_name: str) -> DataFrame:
        partners = live(ledger.partners(side)).filter(~is_blank("tax_code")).select(
            side.partner_id, code_key("tax_code").alias("tax_key")
        )
        return (
            partners.join(open_balance(ledger, side), side.partner_id, "inner")
            .groupBy("tax_key")
            .agg(
                F.count(F.lit(1)).alias(count_name),
                F.sum("open_balance").cast(TOTAL).alias(sum_name),
            )
        )

    ar = per_key(AR, "customer_count", "receivable")
    ap = per_key(AP, "supplier_count", "payable")
    return (
        ar.join(ap, "tax_key", "inner")
        .withColumn("net_position", (F.col("receivable") - F.col("payable")).cast(TOTAL))
        .withColumn("nettable", F.least("receivable", "payable").cast(TOTAL))
        .select("tax_key", "customer_count", "supplier_count", "receivable", "payable",
                "net_position", "nettable")
    )


def top_overdue_customers(ledger: Ledger, today: dt.date, k: int = 20) -> DataFrame:
    """The k customers with the largest overdue balances (a top-k report)."""
    per_customer = (
        aging(ledger, AR, today)
        .filter(F.col("overdue_days") > 0)
        .groupBy("customer_id", "customer_code")
        .agg(
            F.sum("remaining_amount").cast(TOTAL).alias("overdue_balance"),
            F.max("overdue_days").alias("oldest_overdue_days"),
        )
        .filter(F.col("overdue_balance") > 0)
        .withColumn("_code_key", code_key("customer_code"))
    )
    order = [F.col("overdue_balance").desc(), F.col("_code_key"), F.col("customer_id")]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id",
        "customer_code",
        "overdue_balance",
        "oldest_overdue_days",
    )


def monthly_cash_flow(ledger: Ledger) -> DataFrame:
    """Receipts and disbursements per month and payment method."""
    parts = []
    for side in SIDES:
        parts.append(
            unique_payments(ledger.payments(side)).select(
                F.lit(side.name).alias("side"),
                F.trunc("payment_date", "month").alias("month"),
                "payment_method",
                "amount_paid",
            )
        )
    return (
        parts[0].unionByName(parts[1])
        .groupBy("side", "month", "payment_method")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("amount_paid").cast(TOTAL).alias("amount_total"),
        )
    )


def netting_history(ledger: Ledger) -> DataFrame:
    """Past netting runs per reference: what each side offset and whether they balance."""
    parts = []
    for side in SIDES:
        parts.append(
            unique_payments(ledger.payments(side).filter(F.col("payment_method") == "Netting"))
            .select(F.lit(side.name).alias("side"), "reference_number", "payment_date", "amount_paid")
        )
    both = parts[0].unionByName(parts[1])
    is_ar, is_ap = F.col("side") == "AR", F.col("side") == "AP"
    return (
        both.groupBy("reference_number")
        .agg(
            F.coalesce(F.sum(F.when(is_ar, F.col("amount_paid"))), _zero()).cast(TOTAL).alias("ar_amount"),
            F.coalesce(F.sum(F.when(is_ap, F.col("amount_paid"))), _zero()).cast(TOTAL).alias("ap_amount"),
            F.count(F.when(is_ar, 1)).alias("ar_count"),
            F.count(F.when(is_ap, 1)).alias("ap_count"),
            F.min("payment_date").alias("first_date"),
            F.max("payment_date").alias("last_date"),
        )
        .withColumn("balanced", F.col("ar_amount") == F.col("ap_amount"))
    )


# Quantiles the dashboard shows.
QUANTILES = (0.5, 0.9, 0.99)
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def overdue_days_quantiles(ledger: Ledger, today: dt.date) -> DataFrame:
    """Approximate quantiles of days overdue per side (rank error within 1%)."""
    overdue = _side_aging(ledger, today).filter(F.col("overdue_days") > 0)
    q = overdue.groupBy("side").agg(
        F.percentile_approx("overdue_days", list(QUANTILES), QUANTILE_ACCURACY).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in QUANTILES]).alias("quantile"), F.col("_q").alias("v"))
    return q.select("side", F.explode(pairs).alias("p")).select(
        "side", F.col("p.quantile").alias("quantile"), F.col("p.v").cast("int").alias("overdue_days")
    )


# Relative standard deviation of the distinct-count sketch: 5% error is 5 of them.
DISTINCT_RSD = 0.01


def overdue_partners_approx(ledger: Ledger, today: dt.date) -> DataFrame:
    """Approximate distinct partners per side and overdue bucket (HyperLogLog++)."""
    return (
        _side_aging(ledger, today)
        .filter(F.col("aging_bucket").isin(*OVERDUE_BUCKETS))
        .groupBy("side", "aging_bucket")
        .agg(F.approx_count_distinct("partner_id", DISTINCT_RSD).alias("partners"))
    )


def month_end_balances(
    ledger: Ledger, from_month: dt.date, to_month: dt.date, side: Side = AR
) -> DataFrame:
    """Each partner's open and 90+ day balance at every month end in a range.

    Rather than re-running the report once per month, each invoice emits a
    change only in the months where its open amount or its 90+ status changes
    (its own month, its payment months, the month it passes 90 days); the
    per-customer month series is then a running sum over at most one row per
    month.  The invoice-level windows span one invoice's few events, and the
    customer-level ones the months of the range.
    """
    first_end = F.last_day(date_lit(from_month))
    last_end = F.last_day(date_lit(to_month))
    pid = side.partner_id
    inv = (
        live(ledger.invoices(side))
        .join(live(ledger.partners(side)).select(pid), pid, "inner")
        .filter(F.col("invoice_date") <= last_end)
        .select(
            "invoice_id",
            pid,
            "total_amount",
            F.greatest(F.last_day("invoice_date"), first_end).alias("_start"),
            F.last_day(F.date_add("due_date", 91)).alias("_m90"),
        )
    )
    pays = (
        unique_payments(ledger.payments(side))
        .filter(F.col("payment_date") <= last_end)
        .select("invoice_id", F.last_day("payment_date").alias("_pm"), "amount_paid")
    )
    pay_events = inv.select("invoice_id", pid, "total_amount", "_start", "_m90").join(
        pays, "invoice_id", "inner"
    ).select(
        "invoice_id", pid, "total_amount", "_m90",
        F.greatest("_pm", "_start").alias("month"), "amount_paid",
    )
    zero = F.lit(0).cast(MONEY)
    marks = inv.select(
        "invoice_id", pid, "total_amount", "_m90", F.col("_start").alias("month"),
        zero.alias("amount_paid"),
    ).unionByName(
        inv.select(
            "invoice_id", pid, "total_amount", "_m90",
            F.greatest("_m90", "_start").alias("month"), zero.alias("amount_paid"),
        )
    )
    events = (
        marks.unionByName(pay_events)
        .filter(F.col("month") <= last_end)
        .groupBy("invoice_id", pid, "total_amount", "_m90", "month")
        .agg(F.sum("amount_paid").alias("_paid"))
    )
    w = Window.partitionBy("invoice_id").orderBy("month")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    remaining = F.col("total_amount") - F.sum("_paid").over(run)
    state = events.withColumn("_open", F.greatest(remaining, F.lit(0))).withColumn(
        "_over", F.when(F.col("month") >= F.col("_m90"), F.col("_open")).otherwise(F.lit(0))
    )
    deltas = (
        state.withColumn("_d_open", F.col("_open") - F.coalesce(F.lag("_open").over(w), F.lit(0)))
        .withColumn("_d_over", F.col("_over") - F.coalesce(F.lag("_over").over(w), F.lit(0)))
        .groupBy(pid, "month")
        .agg(F.sum("_d_open").alias("_d_open"), F.sum("_d_over").alias("_d_over"))
    )
    months = deltas.groupBy(pid).agg(F.min("month").alias("_first")).select(
        pid,
        F.explode(
            F.sequence(F.trunc("_first", "month"), F.trunc(last_end, "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("_m"),
    ).select(pid, F.last_day("_m").alias("month"))
    wc = Window.partitionBy(pid).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    series = (
        months.join(deltas, [pid, "month"], "left")
        .withColumn("open_balance", F.sum(F.coalesce("_d_open", F.lit(0))).over(wc).cast(TOTAL))
        .withColumn("over_90", F.sum(F.coalesce("_d_over", F.lit(0))).over(wc).cast(TOTAL))
    )
    return series.filter((F.col("open_balance") > 0) & (F.col("month") >= first_end)).select(
        F.col("month").alias("month_end"), pid, "open_balance", "over_90"
    )
