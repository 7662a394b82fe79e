"""Reference SQL (DuckDB dialect) of the month-end and audit reports.

{ap} is the live payable aging; the other placeholders are dates and numbers.
"""

_LIVE = """
WITH RECURSIVE inv AS (
  SELECT i.* FROM ar_invoices i JOIN customers c USING (customer_id) WHERE NOT i.is_deleted AND NOT c.is_deleted
),
pays AS (
  SELECT DISTINCT payment_id, invoice_id, payment_date, amount_paid, created_at FROM ar_payments WHERE NOT is_deleted
)"""

# The credit is carried from month to month, one after the other.
TAX_RETURN = """
WITH RECURSIVE rows AS (
  SELECT date_trunc('month', invoice_date) AS m, amount AS sb, tax_amount AS st, CAST(0 AS DECIMAL(18,2)) AS pb, CAST(0 AS DECIMAL(18,2)) AS pt FROM ar_invoices WHERE NOT is_deleted
  UNION ALL
  SELECT date_trunc('month', invoice_date), CAST(0 AS DECIMAL(18,2)), CAST(0 AS DECIMAL(18,2)), amount, tax_amount FROM ap_invoices WHERE NOT is_deleted
),
months AS (
  SELECT CAST(m AS DATE) AS m, COALESCE(SUM(sb), 0) AS sb, COALESCE(SUM(st), 0) AS st, COALESCE(SUM(pb), 0) AS pb, COALESCE(SUM(pt), 0) AS pt
  FROM (SELECT unnest(generate_series(MIN(m), MAX(m), INTERVAL 1 MONTH)) AS m FROM rows) LEFT JOIN rows USING (m) GROUP BY 1
),
carried AS (
  SELECT *, CAST(0 AS DECIMAL(38,2)) AS credit, CAST(greatest(pt - st, 0) AS DECIMAL(38,2)) AS credit_out
  FROM months WHERE m = (SELECT MIN(m) FROM months)
  UNION ALL
  SELECT n.*, c.credit_out, CAST(greatest(c.credit_out + n.pt - n.st, 0) AS DECIMAL(38,2))
  FROM carried c JOIN months n ON n.m = CAST(c.m + INTERVAL 1 MONTH AS DATE)
)
SELECT m, sb, st, pb, pt, credit, greatest(st - pt - credit, 0), credit_out FROM carried
"""

DOUBLED_INVOICES = """
WITH a AS (
  SELECT a.*, CASE WHEN trim(s.tax_code, ' ') <> '' THEN 'T' || upper(rtrim(s.tax_code, ' ')) ELSE 'S' || s.supplier_id END AS company
  FROM ({ap}) a JOIN suppliers s USING (supplier_id) WHERE invoice_amount > 0
),
b AS (
  SELECT *, COALESCE(invoice_date - lag(invoice_date) OVER (PARTITION BY company, invoice_amount ORDER BY invoice_date, invoice_id) > {days}, false) AS apart
  FROM a
),
c AS (SELECT *, COUNT(*) FILTER (WHERE apart) OVER (PARTITION BY company, invoice_amount ORDER BY invoice_date, invoice_id) AS part FROM b)
SELECT MIN(invoice_id) OVER g, invoice_id, invoice_number, supplier_id, invoice_date, invoice_amount, paid_amount,
       greatest(SUM(paid_amount) OVER g - invoice_amount, 0)
FROM c WINDOW g AS (PARTITION BY company, invoice_amount, part) QUALIFY COUNT(*) OVER g > 1
"""

# One state per moment of change, each looked up on its own.
INVOICE_VERSIONS = """
WITH u AS (
  SELECT upper(side) AS side, invoice_id, new_status, new_description, set_deleted, changed_at,
         row_number() OVER (ORDER BY changed_at, update_id) AS o
  FROM invoice_updates
),
inv AS (
  SELECT 'AR' AS side, invoice_id, status, description, is_deleted FROM ar_invoices
  UNION ALL SELECT 'AP', invoice_id, status, description, is_deleted FROM ap_invoices
),
states AS (
  SELECT side, invoice_id, status, description, is_deleted, NULL AS since FROM inv
  UNION ALL
  SELECT i.side, i.invoice_id, COALESCE(max_by(u.new_status, o) FILTER (WHERE u.new_status IS NOT NULL), i.status),
         COALESCE(max_by(u.new_description, o) FILTER (WHERE u.new_description IS NOT NULL), i.description),
         COALESCE(max_by(u.set_deleted, o) FILTER (WHERE u.set_deleted IS NOT NULL), i.is_deleted), t.changed_at
  FROM (SELECT DISTINCT side, invoice_id, changed_at FROM u) t JOIN inv i USING (side, invoice_id)
  JOIN u ON u.side = t.side AND u.invoice_id = t.invoice_id AND u.changed_at <= t.changed_at
  GROUP BY i.side, i.invoice_id, i.status, i.description, i.is_deleted, t.changed_at
),
changed AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY side, invoice_id ORDER BY since NULLS FIRST)
  QUALIFY since IS NULL OR status IS DISTINCT FROM lag(status) OVER w
    OR description IS DISTINCT FROM lag(description) OVER w OR is_deleted IS DISTINCT FROM lag(is_deleted) OVER w
)
SELECT side, invoice_id, row_number() OVER w, status, description, is_deleted, since, lead(since) OVER w
FROM changed WINDOW w AS (PARTITION BY side, invoice_id ORDER BY since NULLS FIRST)
"""

RESTATED_BALANCES = _LIVE + """,
entries AS (
  SELECT customer_id, invoice_date AS d, CAST(created_at AS DATE) AS c, total_amount AS sold, CAST(0 AS DECIMAL(18,2)) AS paid FROM inv
  UNION ALL
  SELECT customer_id, payment_date, CAST(p.created_at AS DATE), CAST(0 AS DECIMAL(18,2)), amount_paid FROM pays p JOIN inv USING (invoice_id)
),
months AS (
  SELECT CAST(last_day(m) AS DATE) AS e FROM range(DATE '{from_month}', DATE '{to_month}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
)
SELECT e, customer_id, COALESCE(SUM(sold - paid) FILTER (WHERE c <= e + {close_days}), 0),
       SUM(sold) FILTER (WHERE c > e + {close_days}), SUM(paid) FILTER (WHERE c > e + {close_days}), SUM(sold - paid)
FROM months JOIN entries ON d <= e GROUP BY 1, 2 HAVING bool_or(c > e + {close_days})
"""

_BUCKET = """CASE WHEN {at} <= due_date THEN 'Current' WHEN {at} - due_date <= 30 THEN '1-30 Days'
  WHEN {at} - due_date <= 60 THEN '31-60 Days' WHEN {at} - due_date <= 90 THEN '61-90 Days' ELSE '90+ Days' END"""
_OWED = "total_amount - COALESCE((SELECT SUM(amount_paid) FROM pays WHERE pays.invoice_id = inv.invoice_id AND payment_date <= {at}), 0)"

BAD_DEBT_ALLOWANCE = _LIVE + """,
months AS (
  SELECT CAST(last_day(m) AS DATE) AS e, CAST(last_day(m + INTERVAL {months} MONTH) AS DATE) AS f
  FROM range(DATE '1990-01-01', DATE '{report_date}', INTERVAL 1 MONTH) t(m)
),
past AS (
  SELECT due_date, e, """ + _OWED.format(at="e") + " AS open_then, " + _OWED.format(at="f") + """ AS open_later
  FROM months JOIN inv ON invoice_date <= e WHERE f <= DATE '{report_date}'
),
rates AS (
  SELECT """ + _BUCKET.format(at="e") + """ AS bucket, CAST(SUM(greatest(open_later, 0)) / SUM(open_then) AS DECIMAL(9,6)) AS rate
  FROM past WHERE open_then > 0 GROUP BY 1
),
now_open AS (
  SELECT customer_id, due_date, """ + _OWED.format(at="DATE '{report_date}'") + """ AS owed FROM inv WHERE invoice_date <= DATE '{report_date}'
),
balances AS (
  SELECT customer_id, """ + _BUCKET.format(at="DATE '{report_date}'") + """ AS bucket, SUM(owed) AS balance FROM now_open WHERE owed > 0 GROUP BY 1, 2
)
SELECT customer_id, bucket, balance, rate, round(CAST(balance AS DECIMAL(28,2)) * rate, 2) FROM balances LEFT JOIN rates USING (bucket)
"""
