"""Month-end and audit work on a ledger: the tax return, the allowance for bad
debts, restated balances, invoices entered twice, and the invoices' history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.aging_rules import aging_bucket, date_lit, remaining
from ledgerflow.functions.keys import code_key, is_blank
from ledgerflow.model import AP, AR, SIDES, TOTAL, Ledger
from ledgerflow.operators.aging import aging, aging_as_of_rows, live
from ledgerflow.operators.collections import month_ends


def _sum(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL)


def tax_return(ledger: Ledger) -> DataFrame:
    """Tax charged less tax paid per month, from the first invoice's month to the last one's.

    A month's surplus of paid tax is a credit for the months after it.  The
    credit is what the running surplus has risen above its lowest point, so it
    needs running sums only, over one row a month.
    """
    parts = []
    for side, name in ((AR, "sales"), (AP, "purchase")):
        other = "purchase" if name == "sales" else "sales"
        none = F.lit(0).cast(TOTAL)
        parts.append(live(ledger.invoices(side)).select(
            F.trunc("invoice_date", "month").alias("month"),
            F.col("amount").cast(TOTAL).alias(f"{name}_base"), F.col("tax_amount").cast(TOTAL).alias(f"{name}_tax"),
            none.alias(f"{other}_base"), none.alias(f"{other}_tax"),
        ))
    amounts = ["sales_base", "sales_tax", "purchase_base", "purchase_tax"]
    sums = parts[0].unionByName(parts[1]).groupBy("month").agg(*[_sum(c).alias(c) for c in amounts])
    calendar = sums.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month")
    )
    months = calendar.join(sums, "month", "left").fillna(0, amounts)
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    surplus = F.sum(F.col("purchase_tax") - F.col("sales_tax")).over(running).cast(TOTAL)
    credit = F.col("surplus") - F.least(F.lit(0).cast(TOTAL), F.min("surplus").over(running))
    due = F.col("sales_tax") - F.col("purchase_tax") - F.col("credit_in")
    return (
        months.withColumn("surplus", surplus)
        .withColumn("credit_out", credit.cast(TOTAL))
        .withColumn("credit_in", F.lag("credit_out", 1, 0).over(Window.orderBy("month")).cast(TOTAL))
        .select("month", *[F.col(c).cast(TOTAL).alias(c) for c in amounts], "credit_in",
                F.greatest(due, F.lit(0)).cast(TOTAL).alias("tax_payable"), "credit_out")
    )


def doubled_supplier_invoices(ledger: Ledger, today: dt.date, days: int = 30) -> DataFrame:
    """Purchase invoices of one company and amount, each dated within ``days`` of the one before.

    Groups depend on the dates only, so a company's invoices are first summed
    up by amount and date; what is ordered in one task is at most one row a day.
    """
    company = F.when(is_blank("tax_code"), F.struct(F.lit("").alias("code"), F.col("supplier_id").alias("own"))).otherwise(
        F.struct(code_key("tax_code").alias("code"), F.lit(0).cast("long").alias("own"))
    )
    suppliers = ledger.suppliers.select("supplier_id", company.alias("company"))
    rows = aging(ledger, AP, today).filter(F.col("invoice_amount") > 0).join(suppliers, "supplier_id").select(
        "company.*", "invoice_id", "invoice_number", "supplier_id", "invoice_date", "invoice_amount", "paid_amount"
    )
    key = ["code", "own", "invoice_amount"]
    by_date = rows.groupBy(*key, "invoice_date").agg(
        F.min("invoice_id").alias("first_id"), F.count("*").alias("n"), F.sum("paid_amount").cast(TOTAL).alias("paid")
    )
    order = Window.partitionBy(*key).orderBy("invoice_date")
    apart = F.coalesce(F.datediff("invoice_date", F.lag("invoice_date").over(order)) > days, F.lit(False)).cast("int")
    group = Window.partitionBy(*key, "part")
    groups = (
        by_date.withColumn("apart", apart)
        .withColumn("part", F.sum("apart").over(order))
        .select(
            *key, "invoice_date", F.min("first_id").over(group).alias("group_id"), F.sum("n").over(group).alias("n"),
            F.greatest(F.sum("paid").over(group) - F.col("invoice_amount"), F.lit(0)).cast(TOTAL).alias("paid_twice"),
        )
        .filter("n > 1")
    )
    return rows.join(groups, [*key, "invoice_date"]).select(
        "group_id", "invoice_id", "invoice_number", "supplier_id", "invoice_date", "invoice_amount", "paid_amount", "paid_twice"
    )


def invoice_versions(ledger: Ledger, updates: DataFrame) -> DataFrame:
    """Every state of every invoice, with the time from which and until which it held.

    The stored row is the first version.  Changes of one moment act together;
    those that leave status, description and deletion flag as they are make no version.
    """
    fields = {"status": "new_status", "description": "new_description", "is_deleted": "set_deleted"}
    stored = [
        ledger.invoices(side).select(
            F.lit(side.name).alias("side"), "invoice_id", *fields, F.lit(True).alias("stored"),
            F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("update_id"),
        )
        for side in SIDES
    ]
    changes = updates.select(
        F.upper("side").alias("side"), "invoice_id", *[F.col(new).alias(old) for old, new in fields.items()],
        F.lit(None).cast("boolean").alias("stored"), F.col("changed_at").cast("timestamp_ntz").alias("changed_at"), "update_id",
    )
    invoice = Window.partitionBy("side", "invoice_id")
    by_turn = invoice.orderBy(F.col("stored").desc_nulls_last(), "changed_at", "update_id")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.lead(F.struct("changed_at")).over(by_turn)
    states = (
        stored[0].unionByName(stored[1]).unionByName(changes)
        .select(
            "side", "invoice_id", "changed_at", "stored", F.last("stored", ignorenulls=True).over(so_far).alias("known"),
            F.struct(*[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields]).alias("state"),
            (F.col("stored").isNotNull() | following.isNull() | (following["changed_at"] != F.col("changed_at"))).alias("settled"),
        )
        .filter("known AND settled")
    )
    by_time = invoice.orderBy(F.col("stored").desc_nulls_last(), "changed_at")
    return (
        states.withColumn("before", F.lag("state").over(by_time))
        .filter("stored OR NOT (state <=> before)")
        .select(
            "side", "invoice_id", F.row_number().over(by_time).alias("version"), "state.*",
            F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(by_time).alias("valid_to"),
        )
    )


def restated_balances(ledger: Ledger, from_month: dt.date, to_month: dt.date, close_days: int = 5) -> DataFrame:
    """Month-end balances of customers that entries recorded after the close changed.

    An entry is written out only for the month ends for which it was late; the
    balances are running sums over a customer's months.
    """
    first, last = month_ends(from_month, to_month)[1], month_ends(from_month, to_month)[-1]
    invoices = live(ledger.ar_invoices).join(live(ledger.customers).select("customer_id"), "customer_id", "left_semi")
    sold = invoices.select(
        "customer_id", F.col("invoice_date").alias("dated"), F.to_date("created_at").alias("recorded"),
        F.col("total_amount").cast(TOTAL).alias("sold"), F.lit(0).cast(TOTAL).alias("paid"),
    )
    payments = live(ledger.ar_payments).select("invoice_id", "payment_id", "payment_date", "created_at", "amount_paid")
    paid = payments.repartition("invoice_id").dropDuplicates(["invoice_id", "payment_id"]).join(
        invoices.select("invoice_id", "customer_id"), "invoice_id"
    ).select(
        "customer_id", F.col("payment_date").alias("dated"), F.to_date("created_at").alias("recorded"),
        F.lit(0).cast(TOTAL).alias("sold"), F.col("amount_paid").cast(TOTAL).alias("paid"),
    )
    entries = sold.unionByName(paid).withColumn("month_end", F.greatest(F.last_day("dated"), date_lit(first))).filter(
        F.col("month_end") <= date_lit(last)
    )
    # The last month end that was closed before the entry was recorded, as its month's first day.
    closed = F.trunc(F.least(F.date_sub("recorded", close_days), F.date_add(date_lit(last), 1)), "month")
    late_months = F.when(
        F.trunc("month_end", "month") < closed,
        F.expr("sequence(trunc(month_end, 'month'), add_months(closed, -1), INTERVAL 1 MONTH)"),
    )
    late = entries.withColumn("closed", closed).select(
        "customer_id", F.explode(late_months).alias("month"), F.col("sold").alias("late_invoices"), F.col("paid").alias("late_payments")
    ).groupBy("customer_id", F.last_day("month").alias("month_end")).agg(
        _sum("late_invoices").alias("late_invoices"), _sum("late_payments").alias("late_payments"), F.lit(True).alias("late")
    )
    sums = entries.groupBy("customer_id", "month_end").agg(_sum(F.col("sold") - F.col("paid")).alias("net"))
    so_far = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        sums.join(late, ["customer_id", "month_end"], "full")
        .withColumn("restated_balance", F.coalesce(F.sum("net").over(so_far), F.lit(0)).cast(TOTAL))
        .filter("late")
        .select(
            "month_end", "customer_id",
            (F.col("restated_balance") - F.col("late_invoices") + F.col("late_payments")).cast(TOTAL).alias("reported_balance"),
            "late_invoices", "late_payments", "restated_balance",
        )
    )


def bad_debt_allowance(ledger: Ledger, report_date: dt.date, months: int = 12) -> DataFrame:
    """Open receivables by customer and aging bucket, and the part expected to stay unpaid.

    The loss rate of a bucket is the share of its balances at past month ends
    that was still open ``months`` later, over all month ends that old.
    """
    # The last month end with `months` months behind it: the report date's own month counts if it is over.
    over = (report_date + dt.timedelta(days=1)).replace(day=1)
    at = over.year * 12 + over.month - 1 - months
    last = dt.date(at // 12, at % 12 + 1, 1) - dt.timedelta(days=1)
    invoices = live(ledger.ar_invoices).join(live(ledger.customers).select("customer_id"), "customer_id", "left_semi")
    paid = (
        live(ledger.ar_payments).select("invoice_id", "payment_id", "payment_date", "amount_paid")
        .repartition("invoice_id").dropDuplicates(["invoice_id", "payment_id"])
        .groupBy("invoice_id", F.last_day("payment_date").alias("month_end")).agg(F.sum("amount_paid").alias("amount"))
        .groupBy("invoice_id").agg(F.collect_list(F.struct("month_end", "amount")).alias("paid"))
    )

    def owed(by: Column) -> Column:
        zero = F.lit(0).cast(TOTAL)
        until = F.aggregate(F.coalesce("paid", F.array()), zero, lambda total, p: (
            total + F.when(p["month_end"] <= by, p["amount"]).otherwise(F.lit(0))).cast(TOTAL))
        return remaining(F.col("total_amount"), until)

    ends = F.expr(f"sequence(trunc(invoice_date, 'month'), DATE '{last.replace(day=1)}', INTERVAL 1 MONTH)")
    past = (
        invoices.filter(F.col("invoice_date") <= date_lit(last)).select("invoice_id", "invoice_date", "due_date", "total_amount")
        .join(paid, "invoice_id", "left")
        .select("due_date", "total_amount", "paid", F.explode(ends).alias("month"))
        .withColumn("at", F.last_day("month"))
        .withColumn("open_then", owed(F.col("at")))
        .filter("open_then > 0")
        .withColumn("open_later", F.greatest(owed(F.last_day(F.add_months("month", months))), F.lit(0)))
    )
    rates = past.groupBy(aging_bucket(F.col("open_then"), F.col("due_date"), F.col("at")).alias("aging_bucket")).agg(
        (F.sum("open_later").cast(TOTAL) / F.sum("open_then").cast(TOTAL)).cast("decimal(9,6)").alias("loss_rate")
    )
    balances = aging_as_of_rows(ledger, AR, report_date).filter("remaining_amount > 0").groupBy("customer_id", "aging_bucket").agg(
        _sum("remaining_amount").alias("open_balance")
    )
    # One row a bucket, so it is broadcast.
    return balances.join(F.broadcast(rates), "aging_bucket", "left").select(
        "customer_id", "aging_bucket", "open_balance", "loss_rate",
        F.round(F.col("open_balance").cast("decimal(28,2)") * F.col("loss_rate"), 2).cast(TOTAL).alias("allowance"),
    )
