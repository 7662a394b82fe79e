"""Reference SQL (DuckDB dialect) of the jobs, filled in with the jobs' default
parameters, for checking the Spark results against an independent engine.

The tables are expected as views named after the tables.  Jobs whose result
is sequential (netting batches) or approximate have no entry here; they are
checked against plain-Python models instead.
"""

from __future__ import annotations

from ledgerflow.operators import aging_sql as A
from ledgerflow.operators import closing_sql as L
from ledgerflow.operators import collections_sql as C
from ledgerflow.operators import intake_sql as I
from ledgerflow.operators import maintenance_sql as M
from ledgerflow.operators import netting_sql as N
from ledgerflow.operators import quality_sql as Q
from ledgerflow.operators import reports_sql as R
from ledgerflow.plans import jobs


def _side(side: str) -> dict[str, str]:
    return A.side_params(side)


def live_aging(side: str, today: str) -> str:
    return A.LIVE_AGING.format(today=today, **_side(side))


def open_balance(side: str) -> str:
    return A.OPEN_BALANCE.format(aging=live_aging(side, "2000-01-01"), **_side(side))


def reference_queries() -> dict[str, str]:
    today = jobs.VALUATION_DATE.isoformat()
    report = jobs.REPORT_DATE.isoformat()
    now = jobs.CLOCK.isoformat(sep=" ")
    ar, ap = live_aging("AR", today), live_aging("AP", today)
    ar_open, ap_open = open_balance("AR"), open_balance("AP")

    def as_of(side: str, partner_filter: str = "") -> str:
        return A.AGING_AS_OF.format(report_date=report, partner_filter=partner_filter, **_side(side))

    def as_of_rows(side: str) -> str:
        return A.AGING_AS_OF_ROWS.format(report_date=report, partner_filter="", **_side(side))

    def open_items(side: str) -> str:
        return A.OPEN_ITEMS.format(aging=live_aging(side, today), code_filter="", **_side(side))

    months = {"from_month": jobs.HISTORY_FROM.isoformat(), "to_month": jobs.HISTORY_TO.isoformat()}
    return {
        "ar_aging": ar,
        "ap_aging": ap,
        "ar_aging_clock_compat": A.CLOCK_COMPAT_AGING.format(
            today=jobs.CLOCK.date().isoformat(), now=now, **_side("AR")
        ),
        "ap_aging_clock_compat": A.CLOCK_COMPAT_AGING.format(
            today=jobs.CLOCK.date().isoformat(), now=now, **_side("AP")
        ),
        "ar_aging_as_of": as_of("AR"),
        "ar_aging_as_of_customer": as_of("AR", f"AND i.customer_id = {jobs.REPORT_CUSTOMER_ID}"),
        "ap_aging_as_of": as_of("AP"),
        "aging_view_sql": A.AGING_LISTING.format(ar=ar, ap=ap),
        "ar_open_items": open_items("AR"),
        "ap_open_items": open_items("AP"),
        "ar_open_balance": ar_open,
        "ap_open_balance": ap_open,
        "netting_eligibility": N.ELIGIBILITY,
        "netting_amounts": N.AMOUNTS.format(ar_open=ar_open, ap_open=ap_open),
        "shared_tax_code_pairs": N.SHARED_TAX_CODE_PAIRS,
        "netting_all_pairs": N.ALL_PAIRS.format(ar_open=ar_open, ap_open=ap_open),
        "netting_history": N.HISTORY,
        "intake_validate": I.VALIDATE.format(),
        "intake_resolve_partner": I.RESOLVE_PARTNER.format(),
        "intake_rejected": I.REJECTED.format(),
        "intake_duplicates": I.DUPLICATES.format(),
        "intake_totals": I.TOTALS.format(),
        "intake_accepted": I.ACCEPTED.format(now=jobs.RUN_STAMP.isoformat(sep=" ")),
        "intake_stream": I.STREAM_RESULT.format(now=jobs.RUN_STAMP.isoformat(sep=" ")),
        "aging_stream": ar,
        "update_touch": M.UPDATE_TOUCH.format(now=jobs.RUN_STAMP.isoformat(sep=" ")),
        "invoice_updates_stream": M.UPDATES_STREAM.format(now=jobs.RUN_STAMP.isoformat(sep=" ")),
        "ledger_roundtrip": M.ROUNDTRIP,
        "ar_overdue_reminders": R.OVERDUE_REMINDERS.format(today=today, ar=ar),
        "ap_due_soon": R.DUE_SOON.format(today=today, ap=ap, days=5),
        "status_mismatch": R.STATUS_MISMATCH.format(ar=ar, ap=ap),
        "overpaid_invoices": R.OVERPAID.format(ar=ar, ap=ap),
        "ar_aging_summary": R.AGING_SUMMARY.format(asof_rows=as_of_rows("AR"), **_side("AR")),
        "ap_aging_summary": R.AGING_SUMMARY.format(asof_rows=as_of_rows("AP"), **_side("AP")),
        "aging_bucket_totals": R.BUCKET_TOTALS.format(ar=ar, ap=ap),
        "credit_limit_exposure": R.CREDIT_LIMIT_EXPOSURE.format(ar=ar, ar_open=ar_open),
        "net_position_by_tax_code": R.NET_POSITION.format(ar_open=ar_open, ap_open=ap_open),
        "ar_month_end_balances": R.MONTH_END_BALANCES.format(
            from_month=jobs.HISTORY_FROM.isoformat(), to_month=jobs.HISTORY_TO.isoformat(), **_side("AR")
        ),
        "ap_month_end_balances": R.MONTH_END_BALANCES.format(
            from_month=jobs.HISTORY_FROM.isoformat(), to_month=jobs.HISTORY_TO.isoformat(), **_side("AP")
        ),
        "top_overdue_customers": R.TOP_OVERDUE.format(ar=ar, k=20),
        "monthly_cash_flow": R.CASH_FLOW,
        "credit_hold_candidates": C.CREDIT_HOLDS.format(ar=ar),
        "dso_by_customer": C.DSO.format(**months),
        "ar_bucket_migration": C.BUCKET_MIGRATION.format(**months),
        "customer_statements": C.STATEMENTS.format(from_date="2026-04-01", to_date=today, **months),
        "vat_return": L.TAX_RETURN,
        "duplicate_supplier_invoices": L.DOUBLED_INVOICES.format(ap=ap, days=30),
        "invoice_history": L.INVOICE_VERSIONS,
        "month_end_restatements": L.RESTATED_BALANCES.format(close_days=5, **months),
        "bad_debt_allowance": L.BAD_DEBT_ALLOWANCE.format(report_date=report, months=12),
        "payment_anomalies": C.PAYMENT_ANOMALIES.format(late_days=30),
        "constraint_violations": Q.violations_sql(),
        "constraint_summary": Q.summary_sql(),
    }
