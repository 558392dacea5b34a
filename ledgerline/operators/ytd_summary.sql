-- uses: income_vs_expense, prior_year_comparable
-- As of 2026-06-15.
WITH c AS (
  SELECT count(*) AS n,
    CAST(coalesce(sum(total_income_eur) FILTER (WHERE substr(year_month, 1, 4) = '2026'), 0) AS DECIMAL(18,2)) AS ytd_income,
    CAST(coalesce(sum(total_expense_eur) FILTER (WHERE substr(year_month, 1, 4) = '2026'), 0) AS DECIMAL(18,2)) AS ytd_expense
  FROM income_vs_expense
),
p AS (SELECT CAST(sum(net_eur) AS DECIMAL(18,2)) AS prev_net FROM prior_year_comparable)
SELECT ytd_income, ytd_expense, CAST(ytd_income - ytd_expense AS DECIMAL(18,2)) AS ytd_net,
       prev_net, CAST(ytd_income - ytd_expense - prev_net AS DECIMAL(18,2)) AS net_delta
FROM c, p WHERE n > 0
