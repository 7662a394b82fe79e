"""Reference SQL (DuckDB dialect) for the aging results, used to test the Spark plans.

Each constant is a template over the ledger tables registered as views under
their own names.  Side placeholders: {side}, {invoices}, {payments},
{partners}, {pid}, {pcode}, {pname}; date placeholders as named.
"""

# Paid totals per invoice: live payments, re-sent copies once; {cut} adds a date filter.
PAID_TOTALS = """
SELECT invoice_id, SUM(amount_paid) AS paid
FROM (SELECT DISTINCT payment_id, invoice_id, amount_paid
      FROM {payments} WHERE NOT is_deleted {cut})
GROUP BY invoice_id
"""

# Live aging at {today}: every live invoice of a live partner, payments of any date.
LIVE_AGING = """
WITH paid AS (""" + PAID_TOTALS.replace("{cut}", "") + """),
base AS (
  SELECT i.invoice_id, i.invoice_number, i.{pid}, p.{pcode}, p.company_name AS {pname},
         i.invoice_date, i.due_date, i.total_amount AS invoice_amount,
         CAST(COALESCE(pd.paid, 0) AS DECIMAL(18,2)) AS paid_amount,
         CAST(i.total_amount - COALESCE(pd.paid, 0) AS DECIMAL(18,2)) AS remaining_amount,
         CAST(DATE '{today}' - i.due_date AS INTEGER) AS n,
         i.status, i.is_deleted
  FROM {invoices} i
  JOIN {partners} p ON p.{pid} = i.{pid} AND NOT p.is_deleted
  LEFT JOIN paid pd ON pd.invoice_id = i.invoice_id
  WHERE NOT i.is_deleted
)
SELECT invoice_id, invoice_number, {pid}, {pcode}, {pname}, invoice_date, due_date,
       invoice_amount, paid_amount, remaining_amount,
       CAST(CASE WHEN remaining_amount <= 0 OR n <= 0 THEN 0 ELSE n END AS INTEGER) AS overdue_days,
       CASE WHEN remaining_amount <= 0 THEN 'Paid'
            WHEN n <= 0 THEN 'Current'
            WHEN n <= 30 THEN '1-30 Days'
            WHEN n <= 60 THEN '31-60 Days'
            WHEN n <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket,
       status, is_deleted
FROM base
"""

# Clock-compatible live aging at timestamp {now} whose date part is {today}.
CLOCK_COMPAT_AGING = """
SELECT invoice_id, invoice_number, {pid}, {pcode}, {pname}, invoice_date, due_date,
       invoice_amount, paid_amount, remaining_amount,
       CASE WHEN remaining_amount > 0 AND due_date = DATE '{today}'
                 AND TIMESTAMP '{now}' > CAST(DATE '{today}' AS TIMESTAMP)
            THEN 0 ELSE overdue_days END AS overdue_days,
       CASE WHEN remaining_amount > 0 AND due_date = DATE '{today}'
                 AND TIMESTAMP '{now}' > CAST(DATE '{today}' AS TIMESTAMP)
            THEN '90+ Days' ELSE aging_bucket END AS aging_bucket,
       status, is_deleted
FROM (""" + LIVE_AGING + """)
"""

# Historical report at {report_date}: invoices and payments dated up to it; {partner_filter} optional.
AGING_AS_OF = """
WITH paid AS (""" + PAID_TOTALS.replace("{cut}", "AND payment_date <= DATE '{report_date}'") + """),
base AS (
  SELECT i.invoice_number, p.{pcode}, p.company_name AS {pname}, i.invoice_date, i.due_date,
         i.total_amount AS invoice_amount,
         CAST(COALESCE(pd.paid, 0) AS DECIMAL(18,2)) AS paid_amount,
         CAST(i.total_amount - COALESCE(pd.paid, 0) AS DECIMAL(18,2)) AS remaining_amount,
         CAST(DATE '{report_date}' - i.due_date AS INTEGER) AS n
  FROM {invoices} i
  JOIN {partners} p ON p.{pid} = i.{pid} AND NOT p.is_deleted
  LEFT JOIN paid pd ON pd.invoice_id = i.invoice_id
  WHERE NOT i.is_deleted AND i.invoice_date <= DATE '{report_date}' {partner_filter}
)
SELECT invoice_number, {pcode}, {pname}, invoice_date, due_date, invoice_amount, paid_amount,
       remaining_amount,
       CAST(CASE WHEN remaining_amount <= 0 OR n <= 0 THEN 0 ELSE n END AS INTEGER) AS overdue_days,
       CASE WHEN remaining_amount <= 0 THEN 'Paid'
            WHEN n <= 0 THEN 'Current'
            WHEN n <= 30 THEN '1-30 Days'
            WHEN n <= 60 THEN '31-60 Days'
            WHEN n <= 90 THEN '61-90 Days'
            ELSE '90+ Days' END AS aging_bucket
FROM base
ORDER BY {pcode}, invoice_date, invoice_number
"""

# Listing over both live aging results, as the SQL view check prints it.
AGING_LISTING = """
SELECT 'AR' AS side, invoice_number, customer_name AS partner_name, remaining_amount,
       overdue_days, aging_bucket FROM ({ar})
UNION ALL
SELECT 'AP' AS side, invoice_number, supplier_name AS partner_name, remaining_amount,
       overdue_days, aging_bucket FROM ({ap})
"""

# Positive balances in FIFO order per partner, optionally for one code key {code_filter}.
OPEN_ITEMS = """
SELECT {pid}, {pcode}, invoice_id, invoice_number, invoice_date, due_date, remaining_amount,
       CAST(ROW_NUMBER() OVER (PARTITION BY {pid} ORDER BY invoice_date, invoice_id) AS INTEGER)
         AS fifo_position
FROM ({aging})
WHERE remaining_amount > 0 {code_filter}
"""

# Open total per live partner, 0 when nothing is owed.
OPEN_BALANCE = """
SELECT p.{pid}, p.{pcode},
       CAST(COALESCE(SUM(a.remaining_amount) FILTER (WHERE a.remaining_amount > 0), 0)
            AS DECIMAL(38,2)) AS open_balance
FROM {partners} p
LEFT JOIN ({aging}) a ON a.{pid} = p.{pid}
WHERE NOT p.is_deleted
GROUP BY p.{pid}, p.{pcode}
"""


def side_params(side: str) -> dict[str, str]:
    """Placeholder values of one side."""
    if side == "AR":
        return dict(side="AR", invoices="ar_invoices", payments="ar_payments",
                    partners="customers", pid="customer_id", pcode="customer_code",
                    pname="customer_name")
    return dict(side="AP", invoices="ap_invoices", payments="ap_payments",
                partners="suppliers", pid="supplier_id", pcode="supplier_code",
                pname="supplier_name")


def live_aging_sql(side: str, today: str) -> str:
    return LIVE_AGING.format(today=today, **side_params(side))

# The historical report's rows with the partner id, unsorted (for grouping).
AGING_AS_OF_ROWS = (
    AGING_AS_OF.replace("SELECT i.invoice_number, p.{pcode}", "SELECT i.{pid}, i.invoice_number, p.{pcode}")
    .replace("SELECT invoice_number, {pcode}, {pname}", "SELECT {pid}, invoice_number, {pcode}, {pname}")
    .replace("ORDER BY {pcode}, invoice_date, invoice_number", "")
)
