-- uses: latest_per_transaction, curate_transactions, curate_budgets, silver_checks, monthly_burn, income_vs_expense, budget_actuals, budget_variance, merchant_medians, in_band_charges, subscription_tracker
-- Silver is always written; gold only when every silver check has no failures.
WITH g AS (SELECT coalesce(max(failures), 0) = 0 AS pass FROM silver_checks)
SELECT 'stg_transactions' AS table_name, true AS written, (SELECT count(*) FROM curate_transactions) AS row_count
UNION ALL SELECT 'stg_budgets', true, (SELECT count(*) FROM curate_budgets)
UNION ALL SELECT 'fct_monthly_burn', pass, CASE WHEN pass THEN (SELECT count(*) FROM monthly_burn) END FROM g
UNION ALL SELECT 'fct_income_vs_expense', pass, CASE WHEN pass THEN (SELECT count(*) FROM income_vs_expense) END FROM g
UNION ALL SELECT 'fct_budget_variance', pass, CASE WHEN pass THEN (SELECT count(*) FROM budget_variance) END FROM g
UNION ALL SELECT 'dim_subscription_tracker', pass, CASE WHEN pass THEN (SELECT count(*) FROM subscription_tracker) END FROM g
