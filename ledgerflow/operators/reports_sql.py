"""Reference SQL (DuckDB dialect) for the notices and reports.

{ar} and {ap} are the live aging queries of :mod:`.aging_sql` at the date in
question, {ar_asof} / {ap_asof} the historical reports, {ar_open} / {ap_open}
the open balances.
"""

OVERDUE_REMINDERS = """
SELECT a.invoice_id, a.invoice_number, a.customer_code, a.customer_name, c.email,
       a.invoice_date, a.due_date, a.overdue_days, a.remaining_amount,
       CAST(DATE '{today}' + INTERVAL 3 DAY AS DATE) AS pay_by
FROM ({ar}) a JOIN customers c USING (customer_id)
WHERE a.overdue_days > 0
"""

DUE_SOON = """
SELECT invoice_id, invoice_number, supplier_code, supplier_name, due_date, remaining_amount,
       CAST(due_date - DATE '{today}' AS INTEGER) AS days_to_due
FROM ({ap})
WHERE remaining_amount > 0 AND due_date >= DATE '{today}'
  AND due_date <= CAST(DATE '{today}' + INTERVAL {days} DAY AS DATE)
"""

STATUS_MISMATCH = """
WITH a AS (
  SELECT 'AR' AS side, invoice_id, status, paid_amount, remaining_amount FROM ({ar})
  UNION ALL
  SELECT 'AP' AS side, invoice_id, status, paid_amount, remaining_amount FROM ({ap})
), e AS (
  SELECT *, CASE WHEN remaining_amount <= 0 THEN 'Paid' WHEN paid_amount = 0 THEN 'Unpaid'
                 ELSE 'Partially Paid' END AS expected_status FROM a
)
SELECT side, invoice_id, status, expected_status, remaining_amount FROM e
WHERE status IS DISTINCT FROM expected_status
"""

OVERPAID = """
SELECT 'AR' AS side, invoice_id, invoice_number, customer_id AS partner_id, invoice_amount,
       paid_amount, CAST(-remaining_amount AS DECIMAL(18,2)) AS overpaid
FROM ({ar}) WHERE remaining_amount < 0
UNION ALL
SELECT 'AP' AS side, invoice_id, invoice_number, supplier_id AS partner_id, invoice_amount,
       paid_amount, CAST(-remaining_amount AS DECIMAL(18,2)) AS overpaid
FROM ({ap}) WHERE remaining_amount < 0
"""

# {asof_rows} must keep the partner id: the historical report joined back to ids.
AGING_SUMMARY = """
SELECT {pid}, {pcode}, COUNT(*) AS invoice_count,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket = 'Current'), 0) AS DECIMAL(38,2)) AS current_total,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket = '1-30 Days'), 0) AS DECIMAL(38,2)) AS d1_30_total,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket = '31-60 Days'), 0) AS DECIMAL(38,2)) AS d31_60_total,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket = '61-90 Days'), 0) AS DECIMAL(38,2)) AS d61_90_total,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket = '90+ Days'), 0) AS DECIMAL(38,2)) AS d90_plus_total,
       CAST(COALESCE(SUM(remaining_amount) FILTER (WHERE aging_bucket <> 'Paid'), 0) AS DECIMAL(38,2)) AS open_total
FROM ({asof_rows})
GROUP BY {pid}, {pcode}
"""

BUCKET_TOTALS = """
SELECT side, aging_bucket, COUNT(*) AS invoice_count,
       CAST(SUM(remaining_amount) AS DECIMAL(38,2)) AS remaining_total
FROM (SELECT 'AR' AS side, aging_bucket, remaining_amount FROM ({ar})
      UNION ALL SELECT 'AP' AS side, aging_bucket, remaining_amount FROM ({ap}))
GROUP BY side, aging_bucket
"""

CREDIT_LIMIT_EXPOSURE = """
WITH o AS ({ar_open}),
d AS (SELECT customer_id, SUM(remaining_amount) AS overdue FROM ({ar}) WHERE overdue_days > 0
      GROUP BY customer_id)
SELECT o.customer_id, o.customer_code, c.credit_limit, o.open_balance,
       CAST(COALESCE(d.overdue, 0) AS DECIMAL(38,2)) AS overdue_balance,
       CAST(c.credit_limit - o.open_balance AS DECIMAL(38,2)) AS headroom,
       o.open_balance > c.credit_limit AS over_limit
FROM o JOIN customers c USING (customer_id) LEFT JOIN d USING (customer_id)
WHERE c.credit_limit > 0 OR o.open_balance > 0
"""

NET_POSITION = """
WITH ar AS ({ar_open}), ap AS ({ap_open}),
c AS (SELECT upper(rtrim(tax_code)) AS tax_key, COUNT(*) AS customer_count,
             SUM(open_balance) AS receivable
      FROM customers JOIN ar USING (customer_id, customer_code)
      WHERE NOT is_deleted AND tax_code IS NOT NULL AND trim(tax_code) <> '' GROUP BY 1),
s AS (SELECT upper(rtrim(tax_code)) AS tax_key, COUNT(*) AS supplier_count,
             SUM(open_balance) AS payable
      FROM suppliers JOIN ap USING (supplier_id, supplier_code)
      WHERE NOT is_deleted AND tax_code IS NOT NULL AND trim(tax_code) <> '' GROUP BY 1)
SELECT tax_key, customer_count, supplier_count, CAST(receivable AS DECIMAL(38,2)) AS receivable,
       CAST(payable AS DECIMAL(38,2)) AS payable,
       CAST(receivable - payable AS DECIMAL(38,2)) AS net_position,
       CAST(least(receivable, payable) AS DECIMAL(38,2)) AS nettable
FROM c JOIN s USING (tax_key)
"""

TOP_OVERDUE = """
WITH o AS (
  SELECT customer_id, customer_code, SUM(remaining_amount) AS overdue_balance,
         MAX(overdue_days) AS oldest_overdue_days
  FROM ({ar}) WHERE overdue_days > 0 GROUP BY customer_id, customer_code
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY overdue_balance DESC, upper(rtrim(customer_code)), customer_id)
            AS INTEGER) AS rank,
       customer_id, customer_code, CAST(overdue_balance AS DECIMAL(38,2)) AS overdue_balance,
       oldest_overdue_days
FROM o WHERE overdue_balance > 0
ORDER BY rank LIMIT {k}
"""

CASH_FLOW = """
WITH p AS (
  SELECT DISTINCT 'AR' AS side, payment_id, payment_date, payment_method, amount_paid
  FROM ar_payments WHERE NOT is_deleted
  UNION ALL
  SELECT DISTINCT 'AP' AS side, payment_id, payment_date, payment_method, amount_paid
  FROM ap_payments WHERE NOT is_deleted
)
SELECT side, CAST(date_trunc('month', payment_date) AS DATE) AS month, payment_method,
       COUNT(*) AS payment_count, CAST(SUM(amount_paid) AS DECIMAL(38,2)) AS amount_total
FROM p GROUP BY 1, 2, 3
"""

# Month ends between {from_month} and {to_month}: the historical report of one
# side re-run at every month end e, summed per partner.
MONTH_END_BALANCES = """
WITH months AS (
  SELECT CAST(last_day(m) AS DATE) AS e
  FROM range(DATE '{from_month}', DATE '{to_month}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
paid AS (
  SELECT m.e, p.invoice_id, SUM(p.amount_paid) AS paid
  FROM months m JOIN (SELECT DISTINCT payment_id, invoice_id, payment_date, amount_paid
                      FROM {payments} WHERE NOT is_deleted) p ON p.payment_date <= m.e
  GROUP BY m.e, p.invoice_id
),
rows AS (
  SELECT m.e, i.{pid}, i.total_amount - COALESCE(pd.paid, 0) AS remaining,
         m.e - i.due_date AS n
  FROM months m
  JOIN {invoices} i ON i.invoice_date <= m.e AND NOT i.is_deleted
  JOIN {partners} c ON c.{pid} = i.{pid} AND NOT c.is_deleted
  LEFT JOIN paid pd ON pd.e = m.e AND pd.invoice_id = i.invoice_id
)
SELECT e AS month_end, {pid},
       CAST(SUM(remaining) FILTER (WHERE remaining > 0) AS DECIMAL(38,2)) AS open_balance,
       CAST(COALESCE(SUM(remaining) FILTER (WHERE remaining > 0 AND n > 90), 0) AS DECIMAL(38,2)) AS over_90
FROM rows GROUP BY e, {pid}
HAVING SUM(remaining) FILTER (WHERE remaining > 0) > 0
"""
