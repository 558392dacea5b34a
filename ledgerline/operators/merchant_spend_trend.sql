-- uses: curate_transactions
-- Monthly spend per merchant, joined to the same merchant's spend one year earlier.
WITH spend AS (
  SELECT merchant, year(date) AS y, month(date) AS m, strftime(date, '%Y-%m') AS year_month,
         CAST(sum(amount_eur) AS DECIMAL(18,2)) AS eur
  FROM curate_transactions
  WHERE type = 'expense' AND merchant IS NOT NULL AND date IS NOT NULL AND amount_eur IS NOT NULL
  GROUP BY ALL
)
SELECT n.merchant, n.year_month, n.eur AS spend_eur, p.eur AS prev_year_eur,
       CAST(n.eur - p.eur AS DECIMAL(18,2)) AS change_eur
FROM spend n LEFT JOIN spend p ON p.merchant = n.merchant AND p.y = n.y - 1 AND p.m = n.m
