-- uses: latest_per_transaction, curate_transactions, curate_budgets, monthly_burn, budget_actuals, budget_variance
SELECT 'fct_monthly_burn' AS table_name, 'year_month,category,type' AS grain,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM monthly_burn GROUP BY year_month, category, type HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'fct_budget_variance', 'year_month,category',
  (SELECT count(*) FROM (SELECT 1 FROM budget_variance GROUP BY year_month, category HAVING count(*) > 1))
