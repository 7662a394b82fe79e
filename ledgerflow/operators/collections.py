"""Receivables work of the collections team: credit holds, sales outstanding,
bucket migration, statements of account, and the cash forecast."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import aging_bucket, date_lit, remaining
from ledgerflow.model import AP, AR, TOTAL, Ledger
from ledgerflow.operators.aging import aging, aging_as_of_rows, live
from ledgerflow.operators.fifo import ordered_running
from ledgerflow.operators.reports import month_end_balances


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)


# Invoices and payments that one task of the bucket migration sums up.
ROWS_A_TASK = 1 << 18


def _payments_by_invoice(ledger: Ledger, parts: int | None = None) -> DataFrame:
    """Live customer payments, copies once, laid out by invoice for what follows,
    in as many parts as Spark chooses if ``parts`` is not given."""
    return (
        live(ledger.ar_payments)
        .select("invoice_id", "payment_id", "payment_number", "payment_date", "amount_paid")
        .repartition(*([parts] if parts else []), "invoice_id")
        .dropDuplicates(["invoice_id", "payment_id"])
    )


def _live_invoices(ledger: Ledger) -> DataFrame:
    """Live sales invoices of live customers."""
    return live(ledger.ar_invoices).join(live(ledger.customers).select("customer_id"), "customer_id", "left_semi")


def credit_hold_candidates(ledger: Ledger, today: dt.date, days: int = 60) -> DataFrame:
    """Live customers that owe more than their credit limit and have an invoice
    more than ``days`` days overdue.  A limit of zero is a limit."""
    late = F.col("overdue_days") > days
    owed = (
        aging(ledger, AR, today)
        .filter(F.col("remaining_amount") > 0)
        .groupBy("customer_id")
        .agg(
            F.sum("remaining_amount").cast(TOTAL).alias("open_balance"),
            F.sum(F.when(late, F.col("remaining_amount"))).cast(TOTAL).alias("overdue_60_balance"),
            F.max(F.when(late, F.col("overdue_days"))).cast("int").alias("oldest_overdue_days"),
        )
        .filter(F.col("oldest_overdue_days").isNotNull())
    )
    return (
        live(ledger.customers)
        .join(owed, "customer_id")
        .filter(F.col("open_balance") > F.col("credit_limit"))
        .select(
            "customer_id", "customer_code", F.col("company_name").alias("customer_name"), "contact_name",
            "email", "phone", "credit_limit", "open_balance",
            (F.col("open_balance") - F.col("credit_limit")).cast(TOTAL).alias("over_limit_by"),
            "overdue_60_balance", "oldest_overdue_days",
        )
    )


def days_sales_outstanding(ledger: Ledger, from_month: dt.date, to_month: dt.date) -> DataFrame:
    """Month-end balance over the month's sales, in days, per customer and month.

    ``dso`` is null when a month has no positive sales.
    """
    none = F.lit(0).cast(TOTAL)
    balances = month_end_balances(ledger, from_month, to_month).select(
        "month_end", "customer_id", "open_balance", none.alias("sales")
    )
    in_range = F.col("invoice_date").between(F.trunc(date_lit(from_month), "month"), F.last_day(date_lit(to_month)))
    sales = _live_invoices(ledger).filter(in_range).select(
        F.last_day("invoice_date").alias("month_end"), "customer_id", none.alias("open_balance"),
        F.col("total_amount").cast(TOTAL).alias("sales"),
    )
    days = F.when(
        F.col("sales") > 0,
        F.col("open_balance").cast("double") / F.col("sales").cast("double") * F.dayofmonth("month_end"),
    )
    return (
        balances.unionByName(sales)
        .groupBy("month_end", "customer_id")
        .agg(_sum(F.col("open_balance")).alias("open_balance"), _sum(F.col("sales")).alias("sales"))
        .withColumn("dso", days)
    )


def month_ends(from_month: dt.date, to_month: dt.date) -> list[dt.date]:
    """Last days of the months from the one before ``from_month`` to ``to_month``."""
    first, last = from_month.year * 12 + from_month.month - 2, to_month.year * 12 + to_month.month - 1
    return [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in range(first, last + 1)]


def bucket_migration(ledger: Ledger, from_month: dt.date, to_month: dt.date) -> DataFrame:
    """Number and balance of invoices by aging bucket at a month end and at the one before.

    One pass sums each invoice's payments up to every month end; the moves are
    then counted where the invoice is, and only the counts are shuffled.  An
    invoice's sums are many times wider than its payments, so they are never
    broadcast, and a task's share of invoices does not grow with the ledger.
    """
    ends = month_ends(from_month, to_month)
    parts = 1 + (ledger.ar_invoices.count() + ledger.ar_payments.count()) // ROWS_A_TASK
    up_to = [F.sum(F.when(F.col("payment_date") <= date_lit(e), F.col("amount_paid"))) for e in ends]
    paid = _payments_by_invoice(ledger, parts).groupBy("invoice_id").agg(F.array(*up_to).alias("paid"))
    invoices = _live_invoices(ledger).filter(F.col("invoice_date") <= date_lit(ends[-1]))
    dates = F.array(*map(date_lit, ends))
    moves = (
        invoices.select("invoice_id", "invoice_date", "due_date", "total_amount")
        .repartition(parts, "invoice_id")
        .join(paid.hint("merge"), "invoice_id", "left")
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(len(ends) - 1))).alias("n"))
        .withColumns({"month_end": F.get(dates, F.col("n")), "before": F.get(dates, F.col("n") - 1)})
        .filter(F.col("invoice_date") <= F.col("month_end"))
        .withColumns({
            "then": remaining(F.col("total_amount"), F.get("paid", F.col("n") - 1)),
            "now": remaining(F.col("total_amount"), F.get("paid", F.col("n"))),
        })
    )
    is_new = F.col("invoice_date") > F.col("before")
    return (
        moves.withColumns({
            "from_bucket": F.when(is_new, F.lit("New")).otherwise(aging_bucket(F.col("then"), F.col("due_date"), F.col("before"))),
            "to_bucket": aging_bucket(F.col("now"), F.col("due_date"), F.col("month_end")),
        })
        .groupBy("month_end", "from_bucket", "to_bucket")
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            _sum(F.when(~is_new & (F.col("then") > 0), F.col("then"))).alias("from_balance"),
            _sum(F.when(F.col("now") > 0, F.col("now"))).alias("to_balance"),
        )
    )


def customer_statements(ledger: Ledger, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """Each customer's opening balance, then its invoices and payments of the
    period with the running balance.

    Running balances are taken per day and then across a customer's days, so a
    large customer is shared out over tasks.
    """
    invoices = _live_invoices(ledger)
    billed = invoices.select(
        "customer_id", F.col("invoice_date").alias("entry_date"), F.lit(1).alias("turn"), F.col("invoice_id").alias("id"),
        F.col("invoice_number").alias("document_number"), F.col("total_amount").cast(TOTAL).alias("amount"),
    )
    received = _payments_by_invoice(ledger).join(invoices.select("invoice_id", "customer_id"), "invoice_id").select(
        "customer_id", F.col("payment_date").alias("entry_date"), F.lit(2).alias("turn"), F.col("payment_id").alias("id"),
        F.col("payment_number").alias("document_number"), (-F.col("amount_paid")).cast(TOTAL).alias("amount"),
    )
    entries = billed.unionByName(received).filter(F.col("entry_date") <= date_lit(to_date))
    earlier = F.col("entry_date") < date_lit(from_date)
    openings = (
        entries.groupBy("customer_id")
        .agg(_sum(F.when(earlier, F.col("amount"))).alias("amount"), F.count_if(~earlier).alias("later"))
        .filter((F.col("later") > 0) | (F.col("amount") != 0))
        .select(
            "customer_id", date_lit(from_date).alias("entry_date"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("id"),
            F.lit(None).cast("string").alias("document_number"), "amount",
        )
    )
    lines = ordered_running(
        openings.unionByName(entries.filter(~earlier)), ["customer_id"], ["entry_date"], ["turn", "id"], "amount"
    )
    kind = F.element_at(F.array(*map(F.lit, ("OPENING", "INVOICE", "PAYMENT"))), F.col("turn") + 1)
    return lines.select(
        "customer_id", (F.col("position") - 1).alias("line_no"), "entry_date", kind.alias("kind"),
        "document_number", "amount", F.col("running_after").alias("balance"),
    )


# Past periods the forecast learns from, and the weeks before and after the due
# date that it tells apart; beyond them invoices count as the earliest or latest.
PAST_PERIODS = 4
EARLIEST, LATEST = -13, 39


def _weeks_late(at: Column) -> Column:
    weeks = F.floor(F.datediff(at, F.col("due_date")) / 7)
    return F.least(F.greatest(weeks, F.lit(EARLIEST)), F.lit(LATEST)).cast("int")


def collection_rates(ledger: Ledger, today: dt.date, weeks: int) -> DataFrame:
    """Share of an open balance paid in each of the next ``weeks`` weeks, by how
    late the invoice is: (late, rates), learned from the periods before ``today``.

    Every past period starts with the invoices then open.  Shares are scaled
    down where payments exceeded the balance.
    """
    starts = [today - dt.timedelta(days=7 * weeks * n) for n in range(1, PAST_PERIODS + 1)]
    payments = _payments_by_invoice(ledger).filter(F.col("payment_date") <= date_lit(today))
    up_to = [F.sum(F.when(F.col("payment_date") <= date_lit(s), F.col("amount_paid"))) for s in starts]
    paid = payments.groupBy("invoice_id").agg(F.array(*up_to).alias("paid"))
    dates = F.array(*map(date_lit, starts))
    cohorts = (
        _live_invoices(ledger)
        .select("invoice_id", "invoice_date", "due_date", "total_amount")
        .join(paid, "invoice_id", "left")
        .select("*", F.posexplode(dates).alias("period", "start"))
        .withColumn("open", remaining(F.col("total_amount"), F.get("paid", F.col("period"))))
        .filter((F.col("invoice_date") <= F.col("start")) & (F.col("open") > 0))
        .select("invoice_id", "period", "open", _weeks_late(F.col("start")).alias("late"))
    )
    ago = F.floor(F.datediff(date_lit(today), F.col("payment_date")) / 7)
    period = F.floor(ago / weeks).cast("int")
    flows = (
        payments.select("invoice_id", "amount_paid", period.alias("period"), (weeks - 1 - ago % weeks).alias("week"))
        .filter(F.col("period") < PAST_PERIODS)
        .groupBy("invoice_id", "period")
        .agg(*[F.sum(F.when(F.col("week") == n, F.col("amount_paid"))).alias(f"w{n}") for n in range(weeks)])
    )
    sums = cohorts.join(flows, ["invoice_id", "period"], "left").groupBy("late").agg(
        F.sum("open").cast("double").alias("open"),
        F.array(*[F.coalesce(F.sum(f"w{n}"), F.lit(0)).cast("double") for n in range(weeks)]).alias("paid"),
    )
    total = F.aggregate("paid", F.lit(0.0), lambda a, b: a + b)
    return sums.select("late", F.transform("paid", lambda p: p / F.greatest(F.col("open"), total)).alias("rates"))


def cash_forecast(ledger: Ledger, today: dt.date, weeks: int = 13) -> DataFrame:
    """Weekly receivables and payables falling due, and the receipts to expect.

    ``expected_in`` applies the past collection rates to the invoices now open.
    """
    week = F.greatest(F.lit(1), F.ceil(F.datediff("due_date", date_lit(today)) / 7)).cast("int")

    def open_by(side, key: Column, name: str) -> DataFrame:
        rows = aging_as_of_rows(ledger, side, today).filter(F.col("remaining_amount") > 0)
        return rows.groupBy(key.alias(name)).agg(F.sum("remaining_amount").cast(TOTAL).alias("amount"))

    expected = (
        open_by(AR, _weeks_late(date_lit(today)), "late")
        .join(collection_rates(ledger, today, weeks), "late")
        .select("amount", F.posexplode("rates").alias("n", "rate"))
        .groupBy((F.col("n") + 1).alias("week"))
        .agg(F.sum(F.col("amount").cast("double") * F.col("rate")).alias("expected"))
        # Rounded down, so that the weeks never add up to more than is open.
        .select("week", (F.floor(F.col("expected") * 100) / 100).cast(TOTAL).alias("expected_in"))
    )
    out = ledger.spark.range(1, weeks + 1).select(F.col("id").cast("int").alias("week"))
    for side, name in ((AR, "scheduled_in"), (AP, "scheduled_out")):
        out = out.join(open_by(side, week, "week").withColumnRenamed("amount", name), "week", "left")
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(TOTAL).alias(name)
    return out.join(expected, "week", "left").select(
        "week", F.date_add(date_lit(today), F.col("week") * 7).alias("week_end"),
        amount("scheduled_in"), amount("scheduled_out"), amount("expected_in"),
    )
