-- uses: budget_variance, available_months, budget_month
SELECT category, status, 'Actual' AS metric, actual_eur AS eur FROM budget_month
UNION ALL SELECT category, status, 'Budget', budget_eur FROM budget_month
