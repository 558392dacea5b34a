-- uses: latest_per_transaction, curate_transactions, monthly_burn
-- Shares in integer hundredths of a percent, rounded half up.
WITH e AS (
  SELECT year_month, category, total_eur,
         CAST(sum(total_eur) OVER (PARTITION BY year_month) AS DECIMAL(18,2)) AS month_total_eur
  FROM monthly_burn WHERE type = 'expense'
),
c AS (
  SELECT *, CAST(total_eur * 100 AS HUGEINT) AS t_c, CAST(month_total_eur * 100 AS HUGEINT) AS m_c FROM e
),
p AS (
  SELECT *, CASE WHEN m_c <> 0 THEN
    sign(t_c) * sign(m_c) * ((2 * abs(t_c) * 10000 + abs(m_c)) // (2 * abs(m_c))) END AS h
  FROM c
)
SELECT year_month, category, total_eur, month_total_eur,
  CASE WHEN abs(h) < 10000000000 THEN CAST(CAST(h AS DECIMAL(38,0)) * 0.01 AS DECIMAL(9,2)) END AS share_pct
FROM p
