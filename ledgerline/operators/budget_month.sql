-- uses: budget_variance, available_months
SELECT v.*, CASE WHEN v.over_budget THEN 'Over budget' ELSE 'Within budget' END AS status
FROM budget_variance v WHERE v.year_month IN (SELECT year_month FROM available_months WHERE is_default)
