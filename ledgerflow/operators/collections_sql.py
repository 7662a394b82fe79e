"""Reference SQL (DuckDB dialect) of the collections reports and the payment audit.

{ar} is the live receivable aging; the other placeholders are dates and numbers.
"""

CREDIT_HOLDS = """
WITH a AS (
  SELECT customer_id, SUM(remaining_amount) AS owed,
         SUM(remaining_amount) FILTER (WHERE overdue_days > 60) AS late, MAX(overdue_days) AS oldest
  FROM ({ar}) WHERE remaining_amount > 0 GROUP BY customer_id
)
SELECT customer_id, customer_code, company_name, contact_name, email, phone, credit_limit,
       owed, owed - credit_limit, late, oldest
FROM a JOIN customers USING (customer_id)
WHERE owed > credit_limit AND oldest > 60
"""

LIVE_ROWS = """
months AS (
  SELECT CAST(last_day(m) AS DATE) AS e, CAST(m - INTERVAL 1 DAY AS DATE) AS p
  FROM range(DATE '{from_month}', DATE '{to_month}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(m)
),
pays AS (
  SELECT DISTINCT payment_id, payment_number, invoice_id, payment_date, amount_paid FROM ar_payments WHERE NOT is_deleted
),
inv AS (
  SELECT i.* FROM ar_invoices i JOIN customers c USING (customer_id) WHERE NOT i.is_deleted AND NOT c.is_deleted
)"""

DSO = "WITH " + LIVE_ROWS + """,
rows AS (
  SELECT e, customer_id, CASE WHEN invoice_date > p THEN total_amount ELSE 0 END AS sold, invoice_date > p AS is_new,
         greatest(total_amount - COALESCE((SELECT SUM(amount_paid) FROM pays
                  WHERE pays.invoice_id = inv.invoice_id AND payment_date <= e), 0), 0) AS owed
  FROM months JOIN inv ON invoice_date <= e
)
SELECT e, customer_id, SUM(owed), SUM(sold),
       CASE WHEN SUM(sold) > 0 THEN CAST(SUM(owed) AS DOUBLE) / CAST(SUM(sold) AS DOUBLE) * day(e) END
FROM rows GROUP BY e, customer_id HAVING SUM(owed) > 0 OR bool_or(is_new)
"""

_BUCKET = """CASE WHEN {rest} <= 0 THEN 'Paid' WHEN {at} <= due_date THEN 'Current'
  WHEN {at} - due_date <= 30 THEN '1-30 Days' WHEN {at} - due_date <= 60 THEN '31-60 Days'
  WHEN {at} - due_date <= 90 THEN '61-90 Days' ELSE '90+ Days' END"""

BUCKET_MIGRATION = "WITH " + LIVE_ROWS + """,
rows AS (
  SELECT e, p, invoice_date, due_date,
         total_amount - COALESCE((SELECT SUM(amount_paid) FROM pays
                  WHERE pays.invoice_id = inv.invoice_id AND payment_date <= p), 0) AS old,
         total_amount - COALESCE((SELECT SUM(amount_paid) FROM pays
                  WHERE pays.invoice_id = inv.invoice_id AND payment_date <= e), 0) AS new
  FROM months JOIN inv ON invoice_date <= e
)
SELECT e, CASE WHEN invoice_date > p THEN 'New' ELSE """ + _BUCKET.format(rest="old", at="p") + """ END AS f,
       """ + _BUCKET.format(rest="new", at="e") + """ AS t, COUNT(*),
       SUM(CASE WHEN invoice_date > p THEN 0 ELSE greatest(old, 0) END), SUM(greatest(new, 0))
FROM rows GROUP BY 1, 2, 3
"""

STATEMENTS = "WITH " + LIVE_ROWS + """,
entries AS (
  SELECT customer_id, invoice_date AS d, 1 AS turn, invoice_id AS id, invoice_number AS number, total_amount AS amount FROM inv
  UNION ALL
  SELECT customer_id, payment_date, 2, payment_id, payment_number, -amount_paid FROM pays JOIN inv USING (invoice_id)
),
lines AS (
  SELECT * FROM entries WHERE d BETWEEN DATE '{from_date}' AND DATE '{to_date}'
  UNION ALL
  SELECT customer_id, DATE '{from_date}', 0, 0, NULL, COALESCE(SUM(amount) FILTER (WHERE d < DATE '{from_date}'), 0)
  FROM entries WHERE d <= DATE '{to_date}' GROUP BY customer_id
  HAVING COALESCE(SUM(amount) FILTER (WHERE d < DATE '{from_date}'), 0) <> 0 OR MAX(d) >= DATE '{from_date}'
)
SELECT customer_id, row_number() OVER w - 1, d, ['OPENING', 'INVOICE', 'PAYMENT'][turn + 1], number, amount, SUM(amount) OVER w
FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY d, turn, id ROWS UNBOUNDED PRECEDING)
"""

_ANOMALIES = """
SELECT '{side}' AS side, payment_id, a.kind, payment_number, invoice_id, payment_date, amount_paid, a.days
FROM (SELECT DISTINCT p.*, i.invoice_date, i.is_deleted AS gone, i.invoice_id IS NULL AS missing
      FROM {payments} p LEFT JOIN {invoices} i USING (invoice_id) WHERE NOT p.is_deleted),
     LATERAL (SELECT 'MISSING_INVOICE' AS kind, NULL AS days WHERE missing
              UNION ALL SELECT 'DELETED_INVOICE', NULL WHERE gone
              UNION ALL SELECT 'BEFORE_INVOICE', invoice_date - payment_date WHERE payment_date < invoice_date
              UNION ALL SELECT 'RECORDED_LATE', CAST(created_at AS DATE) - payment_date
                        WHERE CAST(created_at AS DATE) - payment_date > {late_days}) a
"""
PAYMENT_ANOMALIES = " UNION ALL ".join(
    _ANOMALIES.replace("{side}", side).replace("{payments}", f"{side}_payments").replace("{invoices}", f"{side}_invoices")
    for side in ("AR", "AP")
)
