-- uses: curate_transactions
-- Monthly income, expense, net and the three-row mean of net, rounded in integer cents.
WITH m AS (
  SELECT strftime(date, '%Y-%m') AS year_month,
    CAST(coalesce(sum(amount_eur) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2)) AS total_income_eur,
    CAST(coalesce(sum(amount_eur) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS total_expense_eur
  FROM curate_transactions
  WHERE date IS NOT NULL
  GROUP BY 1
),
n AS (
  SELECT *, CAST(total_income_eur - total_expense_eur AS DECIMAL(18,2)) AS net_eur,
         CAST((total_income_eur - total_expense_eur) * 100 AS HUGEINT) AS net_c
  FROM m
),
r AS (
  SELECT *,
    sum(net_c) OVER w AS s3, count(*) OVER w AS k3
  FROM n
  WINDOW w AS (ORDER BY year_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT year_month, total_income_eur, total_expense_eur, net_eur,
  CAST(CAST(sign(s3) * ((2 * abs(s3) + k3) // (2 * k3)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))
    AS rolling_3m_avg_net_eur
FROM r
