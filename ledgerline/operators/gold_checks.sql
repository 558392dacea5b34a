-- uses: latest_per_transaction, curate_transactions, curate_budgets, monthly_burn, income_vs_expense, budget_actuals, budget_variance, merchant_medians, in_band_charges, subscription_tracker
WITH mb AS (SELECT * FROM monthly_burn), ie AS (SELECT * FROM income_vs_expense),
bv AS (SELECT * FROM budget_variance), st AS (SELECT * FROM subscription_tracker)
SELECT 'fct_monthly_burn' AS table_name, 'year_month' AS column_name, 'not_null' AS check_kind, CAST(count(*) FILTER (WHERE year_month IS NULL) AS BIGINT) AS failures FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'type', 'not_null', count(*) FILTER (WHERE type IS NULL) FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'type', 'accepted_values', count(*) FILTER (WHERE type NOT IN ('income', 'expense')) FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'total_eur', 'not_null', count(*) FILTER (WHERE total_eur IS NULL) FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'total_eur', 'expression_is_true', count(*) FILTER (WHERE NOT (total_eur > 0)) FROM mb
UNION ALL SELECT 'fct_monthly_burn', 'ytd_total_eur', 'not_null', count(*) FILTER (WHERE ytd_total_eur IS NULL) FROM mb
UNION ALL SELECT 'fct_income_vs_expense', 'year_month', 'not_null', count(*) FILTER (WHERE year_month IS NULL) FROM ie
UNION ALL SELECT 'fct_income_vs_expense', 'year_month', 'unique', (SELECT count(*) FROM (SELECT year_month FROM ie WHERE year_month IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fct_income_vs_expense', 'total_income_eur', 'not_null', count(*) FILTER (WHERE total_income_eur IS NULL) FROM ie
UNION ALL SELECT 'fct_income_vs_expense', 'total_expense_eur', 'not_null', count(*) FILTER (WHERE total_expense_eur IS NULL) FROM ie
UNION ALL SELECT 'fct_income_vs_expense', 'net_eur', 'not_null', count(*) FILTER (WHERE net_eur IS NULL) FROM ie
UNION ALL SELECT 'fct_income_vs_expense', 'rolling_3m_avg_net_eur', 'not_null', count(*) FILTER (WHERE rolling_3m_avg_net_eur IS NULL) FROM ie
UNION ALL SELECT 'fct_budget_variance', 'year_month', 'not_null', count(*) FILTER (WHERE year_month IS NULL) FROM bv
UNION ALL SELECT 'fct_budget_variance', 'category', 'not_null', count(*) FILTER (WHERE category IS NULL) FROM bv
UNION ALL SELECT 'fct_budget_variance', 'actual_eur', 'not_null', count(*) FILTER (WHERE actual_eur IS NULL) FROM bv
UNION ALL SELECT 'dim_subscription_tracker', 'merchant', 'not_null', count(*) FILTER (WHERE merchant IS NULL) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'merchant', 'unique', (SELECT count(*) FROM (SELECT merchant FROM st WHERE merchant IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_subscription_tracker', 'estimated_monthly_cost_eur', 'not_null', count(*) FILTER (WHERE estimated_monthly_cost_eur IS NULL) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'estimated_monthly_cost_eur', 'expression_is_true', count(*) FILTER (WHERE NOT (estimated_monthly_cost_eur > 0)) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'first_seen', 'not_null', count(*) FILTER (WHERE first_seen IS NULL) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'last_seen', 'not_null', count(*) FILTER (WHERE last_seen IS NULL) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'occurrence_count', 'not_null', count(*) FILTER (WHERE occurrence_count IS NULL) FROM st
UNION ALL SELECT 'dim_subscription_tracker', 'occurrence_count', 'expression_is_true', count(*) FILTER (WHERE NOT (occurrence_count >= 3)) FROM st
