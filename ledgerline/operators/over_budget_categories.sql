-- uses: budget_variance, available_months, budget_month
SELECT a.year_month,
  coalesce((SELECT string_agg(category, ', ' ORDER BY category) FROM budget_month WHERE over_budget), '')
    AS categories
FROM available_months a WHERE a.is_default
