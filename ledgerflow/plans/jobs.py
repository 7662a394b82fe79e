"""Jobs over a ledger location: ``job(spark, location, **parameters) -> DataFrame``.

``location`` is a folder holding the ledger tables (``customers.parquet``,
``ar_invoices.parquet``, ...) and the raw inputs (``submissions``,
``netting_requests``, ``invoice_updates``).  Every job reads whole tables and
returns a lazy DataFrame, except jobs that change the ledger: those publish a
new ledger version under the session's shared checkpoint folder first and
return what they recorded.

Dates default to fixed values so that a rerun gives the same answer; pass
``today=...`` and friends for any other date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.model import AP, AR
from ledgerflow.operators import aging as aging_ops
from ledgerflow.operators import balances, closing, collections, delay_model, intake, netting, notices, quality, reports
from ledgerflow.sources.ledger_io import read_ledger, read_table

# Default valuation date: the close of the books the jobs are usually run on.
VALUATION_DATE = dt.date(2026, 6, 30)
# Default date of historical reports: the last year end before it.
REPORT_DATE = dt.date(2025, 12, 31)
# Default clock reading for the clock-compatible views: mid-morning of the valuation date.
CLOCK = dt.datetime(2026, 6, 30, 9, 30, 0)
# Default run stamp written into created_at and updated_at.
RUN_STAMP = dt.datetime(2026, 6, 30, 18, 0, 0)
# Default customer of the single-customer report.
REPORT_CUSTOMER_ID = 1


def ar_aging(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Receivable aging at ``today``, payments of any date counted."""
    return aging_ops.aging(read_ledger(spark, location), AR, today)


def ap_aging(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Payable aging at ``today``, payments of any date counted."""
    return aging_ops.aging(read_ledger(spark, location), AP, today)


def ar_aging_clock_compat(
    spark: SparkSession, location: str, now: dt.datetime = CLOCK
) -> DataFrame:
    """Receivable aging as the stored views compute it from the clock."""
    return aging_ops.aging_clock_compat(read_ledger(spark, location), AR, now)


def ap_aging_clock_compat(
    spark: SparkSession, location: str, now: dt.datetime = CLOCK
) -> DataFrame:
    """Payable aging as the stored views compute it from the clock."""
    return aging_ops.aging_clock_compat(read_ledger(spark, location), AP, now)


def ar_aging_as_of(
    spark: SparkSession, location: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Receivable aging report as it stood on ``report_date``, all customers, sorted."""
    return aging_ops.aging_as_of(read_ledger(spark, location), AR, report_date)


def ar_aging_as_of_customer(
    spark: SparkSession,
    location: str,
    report_date: dt.date = REPORT_DATE,
    customer_id: int = REPORT_CUSTOMER_ID,
) -> DataFrame:
    """Receivable aging report as of ``report_date`` for one customer id."""
    return aging_ops.aging_as_of(read_ledger(spark, location), AR, report_date, customer_id)


def ap_aging_as_of(
    spark: SparkSession, location: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Payable aging report as it stood on ``report_date``, all suppliers, sorted."""
    return aging_ops.aging_as_of(read_ledger(spark, location), AP, report_date)


def aging_view_sql(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Both aging results registered as SQL views and listed through SQL."""
    return aging_ops.aging_listing(read_ledger(spark, location), today)


def ar_open_items(
    spark: SparkSession, location: str, customer_code: str | None = None
) -> DataFrame:
    """Open sales invoices per customer in FIFO order."""
    return balances.open_items(read_ledger(spark, location), AR, customer_code)


def ap_open_items(
    spark: SparkSession, location: str, supplier_code: str | None = None
) -> DataFrame:
    """Open purchase invoices per supplier in FIFO order."""
    return balances.open_items(read_ledger(spark, location), AP, supplier_code)


def ar_open_balance(spark: SparkSession, location: str) -> DataFrame:
    """Open receivable total per live customer."""
    return balances.open_balance(read_ledger(spark, location), AR)


def ap_open_balance(spark: SparkSession, location: str) -> DataFrame:
    """Open payable total per live supplier."""
    return balances.open_balance(read_ledger(spark, location), AP)


# ---------------------------------------------------------------- netting

def _requests(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "netting_requests")


def netting_eligibility(spark: SparkSession, location: str) -> DataFrame:
    """Each netting request judged alone: partners found and live, same tax code."""
    checked = netting.check_requests(read_ledger(spark, location), _requests(spark, location))
    return checked.select("request_id", "customer_id", "supplier_id", "outcome")


def netting_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Each netting request judged alone: both open totals and the amount to offset."""
    return netting.netting_amounts(read_ledger(spark, location), _requests(spark, location))


def _netting_run(spark: SparkSession, location: str, run_date: dt.date) -> netting.NettingRun:
    return netting.run_requests(read_ledger(spark, location), _requests(spark, location), run_date)


def netting_fifo_ar(
    spark: SparkSession, location: str, run_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Receivable-side allocations of a netting batch, oldest invoice first."""
    return netting.fifo_allocations(_netting_run(spark, location, run_date), AR)


def netting_fifo_ap(
    spark: SparkSession, location: str, run_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Payable-side allocations of a netting batch, oldest invoice first."""
    return netting.fifo_allocations(_netting_run(spark, location, run_date), AP)


def netting_payments(
    spark: SparkSession, location: str, run_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Payment records a netting batch creates on both sides."""
    ledger = read_ledger(spark, location)
    run = netting.run_requests(ledger, _requests(spark, location), run_date)
    return netting.netting_payments(ledger, run).drop("invoice_date")


def shared_tax_code_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Live customer and supplier pairs that are the same company by tax code."""
    return netting.shared_tax_code_pairs(read_ledger(spark, location))


def netting_all_pairs_amounts(spark: SparkSession, location: str) -> DataFrame:
    """Amount each pair sharing a tax code nets when all pairs are netted in code order."""
    return netting.all_pairs_pieces(read_ledger(spark, location)).select(
        "customer_id", "supplier_id", "tax_key", "netted_amount"
    )


def netting_all_allocations(
    spark: SparkSession, location: str, netting_date: dt.date = VALUATION_DATE
) -> DataFrame:
    """Invoice-level allocations of the all-pairs netting on both sides."""
    ledger = read_ledger(spark, location)
    pieces = netting.all_pairs_pieces(ledger)
    return netting.all_pairs_allocations(netting.all_pairs_run(ledger, pieces, netting_date))


# ---------------------------------------------------------------- intake

def _submissions(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "submissions")


def intake_validate(spark: SparkSession, location: str) -> DataFrame:
    """Form rules 1 to 9 on every distinct submission; reason null when they pass."""
    return intake.validate(_submissions(spark, location)).select(
        "submission_id", F.col("t_invoice_type").alias("invoice_type"), "reason"
    )


def intake_resolve_partner(spark: SparkSession, location: str) -> DataFrame:
    """Partner id of every submission that passes the form rules."""
    valid = intake.validate(_submissions(spark, location)).filter(F.col("reason").isNull())
    return intake.resolve_partners(read_ledger(spark, location), valid).select(
        "submission_id", "side", "partner_id"
    )


def _decided(spark: SparkSession, location: str) -> tuple:
    ledger = read_ledger(spark, location)
    return ledger, intake.decide(ledger, _submissions(spark, location))


def intake_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Submissions rejected because their number is already taken on their side."""
    return intake.duplicates(_decided(spark, location)[1])


def intake_totals(spark: SparkSession, location: str) -> DataFrame:
    """Exact amount, tax and total of every accepted submission."""
    return intake.totals(_decided(spark, location)[1])


def intake_accepted_rows(
    spark: SparkSession, location: str, now: dt.datetime = RUN_STAMP
) -> DataFrame:
    """Accepted submissions as new invoice rows, without writing them."""
    ledger, decided = _decided(spark, location)
    return intake.accepted_invoices(ledger, decided, now)


def intake_rejected(spark: SparkSession, location: str) -> DataFrame:
    """Rejected submissions with the first rule each fails."""
    return intake.rejected(_decided(spark, location)[1])


# ---------------------------------------------------------------- notices

def ar_overdue_reminders(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE
) -> DataFrame:
    """One reminder row per overdue sales invoice."""
    return notices.overdue_reminders(read_ledger(spark, location), today)


def ar_reminder_html(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE
) -> DataFrame:
    """An escaped HTML reminder body per overdue sales invoice."""
    return notices.render_reminders(notices.overdue_reminders(read_ledger(spark, location), today))


def ap_due_soon(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE, days: int = 5
) -> DataFrame:
    """Open purchase invoices falling due in the next ``days`` days."""
    return notices.due_soon(read_ledger(spark, location), today, days)


def ap_due_digest(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE, days: int = 5
) -> DataFrame:
    """The due-soon list folded into one HTML table with counts and total."""
    return notices.render_digest(notices.due_soon(read_ledger(spark, location), today, days))


# ---------------------------------------------------------------- quality and reports

def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Every violation of the declared table constraints."""
    return quality.violations(read_ledger(spark, location))


def constraint_summary(spark: SparkSession, location: str) -> DataFrame:
    """Violations counted per table, rule and column."""
    return quality.violation_summary(quality.violations(read_ledger(spark, location)))


def status_mismatch(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Invoices whose stored status disagrees with their payments."""
    return reports.status_mismatch(read_ledger(spark, location), today)


def overpaid_invoices(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Invoices paid beyond their total on either side."""
    return reports.overpaid_invoices(read_ledger(spark, location), today)


def ar_aging_summary(
    spark: SparkSession, location: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Customer-by-bucket receivable summary as of a date."""
    return reports.aging_summary(read_ledger(spark, location), AR, report_date)


def ap_aging_summary(
    spark: SparkSession, location: str, report_date: dt.date = REPORT_DATE
) -> DataFrame:
    """Supplier-by-bucket payable summary as of a date."""
    return reports.aging_summary(read_ledger(spark, location), AP, report_date)


def aging_bucket_totals(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Count and balance per side and aging bucket."""
    return reports.bucket_totals(read_ledger(spark, location), today)


def credit_limit_exposure(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE
) -> DataFrame:
    """Open and overdue receivables against each customer's credit limit."""
    return reports.credit_limit_exposure(read_ledger(spark, location), today)


def net_position_by_tax_code(spark: SparkSession, location: str) -> DataFrame:
    """Receivable minus payable of each company on both sides, by tax code."""
    return reports.net_position_by_tax_code(read_ledger(spark, location))


# Default range of the month-end history: the calendar year before the valuation date.
HISTORY_FROM = dt.date(2025, 7, 1)
HISTORY_TO = dt.date(2026, 6, 1)


def ar_month_end_balances(
    spark: SparkSession,
    location: str,
    from_month: dt.date = HISTORY_FROM,
    to_month: dt.date = HISTORY_TO,
) -> DataFrame:
    """Each customer's open and 90+ day receivables at every month end in a range."""
    return reports.month_end_balances(read_ledger(spark, location), from_month, to_month, AR)


def ap_month_end_balances(
    spark: SparkSession,
    location: str,
    from_month: dt.date = HISTORY_FROM,
    to_month: dt.date = HISTORY_TO,
) -> DataFrame:
    """Each supplier's open and 90+ day payables at every month end in a range."""
    return reports.month_end_balances(read_ledger(spark, location), from_month, to_month, AP)


def top_overdue_customers(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE, k: int = 20
) -> DataFrame:
    """The k customers with the largest overdue receivables."""
    return reports.top_overdue_customers(read_ledger(spark, location), today, k)


def monthly_cash_flow(spark: SparkSession, location: str) -> DataFrame:
    """Receipts and disbursements per month and payment method."""
    return reports.monthly_cash_flow(read_ledger(spark, location))


def netting_history(spark: SparkSession, location: str) -> DataFrame:
    """Past netting runs audited from stored payments."""
    return reports.netting_history(read_ledger(spark, location))


def overdue_days_quantiles(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE
) -> DataFrame:
    """Approximate quantiles of days overdue per side."""
    return reports.overdue_days_quantiles(read_ledger(spark, location), today)


def overdue_customers_approx(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE
) -> DataFrame:
    """Approximate distinct partners per side and overdue bucket."""
    return reports.overdue_partners_approx(read_ledger(spark, location), today)


def payment_delay_model(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Expected payment date of every open sales invoice, learned from settled ones."""
    return delay_model.payment_delay_forecast(read_ledger(spark, location), today)


# ---------------------------------------------------------------- collections

def credit_hold_candidates(spark: SparkSession, location: str, today: dt.date = VALUATION_DATE) -> DataFrame:
    """Customers over their credit limit with receivables more than 60 days overdue."""
    return collections.credit_hold_candidates(read_ledger(spark, location), today)


def dso_by_customer(
    spark: SparkSession, location: str, from_month: dt.date = HISTORY_FROM, to_month: dt.date = HISTORY_TO
) -> DataFrame:
    """Days sales outstanding per customer and month."""
    return collections.days_sales_outstanding(read_ledger(spark, location), from_month, to_month)


def ar_bucket_migration(
    spark: SparkSession, location: str, from_month: dt.date = HISTORY_FROM, to_month: dt.date = HISTORY_TO
) -> DataFrame:
    """How receivables move between aging buckets from month end to month end."""
    return collections.bucket_migration(read_ledger(spark, location), from_month, to_month)


def customer_statements(
    spark: SparkSession,
    location: str,
    from_date: dt.date = dt.date(2026, 4, 1),
    to_date: dt.date = VALUATION_DATE,
) -> DataFrame:
    """Statement of account of every customer over a period, by default the last quarter."""
    return collections.customer_statements(read_ledger(spark, location), from_date, to_date)


def cash_forecast(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE, weeks: int = 13
) -> DataFrame:
    """Weekly receipts to expect, against invoices falling due on both sides."""
    return collections.cash_forecast(read_ledger(spark, location), today, weeks)


def payment_anomalies(spark: SparkSession, location: str, late_days: int = 30) -> DataFrame:
    """Payments that do not fit their invoice or were recorded late."""
    return quality.payment_anomalies(read_ledger(spark, location), late_days)


# ---------------------------------------------------------------- closing

def vat_return(spark: SparkSession, location: str) -> DataFrame:
    """Tax to pay per month, unused credit carried on."""
    return closing.tax_return(read_ledger(spark, location))


def duplicate_supplier_invoices(
    spark: SparkSession, location: str, today: dt.date = VALUATION_DATE, days: int = 30
) -> DataFrame:
    """Purchase invoices probably entered twice, and what was paid on them too often."""
    return closing.doubled_supplier_invoices(read_ledger(spark, location), today, days)


def invoice_history(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every invoice, from the change records."""
    return closing.invoice_versions(read_ledger(spark, location), read_table(spark, location, "invoice_updates"))


def month_end_restatements(
    spark: SparkSession,
    location: str,
    from_month: dt.date = HISTORY_FROM,
    to_month: dt.date = HISTORY_TO,
    close_days: int = 5,
) -> DataFrame:
    """Month-end balances that entries recorded after the close changed."""
    return closing.restated_balances(read_ledger(spark, location), from_month, to_month, close_days)


def bad_debt_allowance(
    spark: SparkSession, location: str, report_date: dt.date = REPORT_DATE, months: int = 12
) -> DataFrame:
    """Allowance for bad debts per customer and aging bucket."""
    return closing.bad_debt_allowance(read_ledger(spark, location), report_date, months)
