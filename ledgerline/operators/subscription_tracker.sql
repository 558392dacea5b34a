-- uses: curate_transactions, merchant_medians, in_band_charges
-- Merchants with in-band charges in three or more months; cost is the median to the cent.
WITH g AS (
  SELECT merchant, min(date) AS first_seen, max(date) AS last_seen,
         count(DISTINCT year_month) AS months
  FROM in_band_charges GROUP BY merchant
)
SELECT g.merchant,
  CAST(CAST(sign(s) * ((2 * abs(s) + 200) // 400) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
    AS estimated_monthly_cost_eur,
  g.first_seen, g.last_seen, CAST(g.months AS INTEGER) AS occurrence_count
FROM g JOIN (SELECT merchant, CAST(median_amount_eur * 20000 AS HUGEINT) AS s FROM merchant_medians) m
  ON g.merchant = m.merchant
WHERE g.months >= 3
