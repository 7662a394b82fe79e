"""Reference SQL (DuckDB dialect) for the netting checks that have a closed form.

Templates over the ledger tables and ``netting_requests`` registered as views
under their own names.  {ar_open} and {ap_open} are the open-balance queries of
:mod:`.aging_sql` for each side.
"""

# Each request judged alone: live partners by code key, then tax codes.
ELIGIBILITY = """
SELECT r.request_id, c.customer_id, s.supplier_id,
       CASE WHEN c.customer_id IS NULL OR s.supplier_id IS NULL THEN 'PARTNER_NOT_FOUND'
            WHEN c.tax_code IS NULL OR s.tax_code IS NULL
                 OR upper(rtrim(c.tax_code)) <> upper(rtrim(s.tax_code)) THEN 'TAX_CODE_MISMATCH'
            ELSE 'ELIGIBLE' END AS outcome
FROM netting_requests r
LEFT JOIN customers c ON upper(rtrim(c.customer_code)) = upper(rtrim(r.customer_code)) AND NOT c.is_deleted
LEFT JOIN suppliers s ON upper(rtrim(s.supplier_code)) = upper(rtrim(r.supplier_code)) AND NOT s.is_deleted
"""

# Open totals and the offsettable amount per request judged alone.
AMOUNTS = """
WITH e AS (""" + ELIGIBILITY + """),
ar AS ({ar_open}), ap AS ({ap_open}),
j AS (
  SELECT e.request_id, e.outcome,
         CASE WHEN e.outcome = 'ELIGIBLE' THEN ar.open_balance END AS open_ar,
         CASE WHEN e.outcome = 'ELIGIBLE' THEN ap.open_balance END AS open_ap
  FROM e LEFT JOIN ar ON ar.customer_id = e.customer_id
         LEFT JOIN ap ON ap.supplier_id = e.supplier_id
)
SELECT request_id,
       CASE WHEN outcome <> 'ELIGIBLE' THEN outcome
            WHEN least(open_ar, open_ap) = 0 THEN 'NOTHING_TO_NET' ELSE 'NETTED' END AS outcome,
       CAST(open_ar AS DECIMAL(38,2)) AS open_ar, CAST(open_ap AS DECIMAL(38,2)) AS open_ap,
       CAST(least(open_ar, open_ap) AS DECIMAL(38,2)) AS netting_amount
FROM j
"""

# Live partners with an equal non-blank tax code.
SHARED_TAX_CODE_PAIRS = """
SELECT c.customer_id, c.customer_code, s.supplier_id, s.supplier_code,
       upper(rtrim(c.tax_code)) AS tax_key
FROM customers c
JOIN suppliers s ON upper(rtrim(c.tax_code)) = upper(rtrim(s.tax_code))
WHERE NOT c.is_deleted AND NOT s.is_deleted
  AND c.tax_code IS NOT NULL AND trim(c.tax_code) <> ''
  AND s.tax_code IS NOT NULL AND trim(s.tax_code) <> ''
"""

# All-pairs netting by the interval formula.
ALL_PAIRS = """
WITH ar AS ({ar_open}), ap AS ({ap_open}),
c AS (
  SELECT c.customer_id, upper(rtrim(c.tax_code)) AS tax_key, ar.open_balance,
         SUM(ar.open_balance) OVER (PARTITION BY upper(rtrim(c.tax_code))
             ORDER BY upper(rtrim(c.customer_code)), c.customer_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
  FROM customers c JOIN ar USING (customer_id)
  WHERE NOT c.is_deleted AND c.tax_code IS NOT NULL AND trim(c.tax_code) <> ''
),
s AS (
  SELECT s.supplier_id, upper(rtrim(s.tax_code)) AS tax_key, ap.open_balance,
         SUM(ap.open_balance) OVER (PARTITION BY upper(rtrim(s.tax_code))
             ORDER BY upper(rtrim(s.supplier_code)), s.supplier_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hi
  FROM suppliers s JOIN ap USING (supplier_id)
  WHERE NOT s.is_deleted AND s.tax_code IS NOT NULL AND trim(s.tax_code) <> ''
)
SELECT c.customer_id, s.supplier_id, c.tax_key,
       CAST(least(c.hi, s.hi) - greatest(c.hi - c.open_balance, s.hi - s.open_balance)
            AS DECIMAL(38,2)) AS netted_amount
FROM c JOIN s USING (tax_key)
WHERE least(c.hi, s.hi) - greatest(c.hi - c.open_balance, s.hi - s.open_balance) > 0
"""

# Stored netting payments per reference.
HISTORY = """
WITH p AS (
  SELECT DISTINCT 'AR' AS side, payment_id, reference_number, payment_date, amount_paid
  FROM ar_payments WHERE NOT is_deleted AND payment_method = 'Netting'
  UNION ALL
  SELECT DISTINCT 'AP' AS side, payment_id, reference_number, payment_date, amount_paid
  FROM ap_payments WHERE NOT is_deleted AND payment_method = 'Netting'
)
SELECT reference_number,
       CAST(COALESCE(SUM(amount_paid) FILTER (WHERE side = 'AR'), 0) AS DECIMAL(38,2)) AS ar_amount,
       CAST(COALESCE(SUM(amount_paid) FILTER (WHERE side = 'AP'), 0) AS DECIMAL(38,2)) AS ap_amount,
       COUNT(*) FILTER (WHERE side = 'AR') AS ar_count,
       COUNT(*) FILTER (WHERE side = 'AP') AS ap_count,
       MIN(payment_date) AS first_date, MAX(payment_date) AS last_date,
       COALESCE(SUM(amount_paid) FILTER (WHERE side = 'AR'), 0)
         = COALESCE(SUM(amount_paid) FILTER (WHERE side = 'AP'), 0) AS balanced
FROM p GROUP BY reference_number
"""
