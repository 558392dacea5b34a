-- uses: budget_actuals, curate_budgets
-- Spend against budget; the percentage is rounded half up in integer hundredths.
WITH j AS (
  SELECT a.year_month, a.category, a.actual_eur, b.monthly_budget_eur AS budget_eur,
         CAST((a.actual_eur - b.monthly_budget_eur) * 100 AS HUGEINT) AS v_c,
         CAST(b.monthly_budget_eur * 100 AS HUGEINT) AS b_c
  FROM budget_actuals a LEFT JOIN curate_budgets b ON a.category = b.category
),
p AS (
  SELECT *, CASE WHEN b_c <> 0 THEN
      sign(v_c) * sign(b_c) * ((2 * abs(v_c) * 10000 + abs(b_c)) // (2 * abs(b_c))) END AS pct_h
  FROM j
)
SELECT year_month, category, actual_eur, budget_eur,
  TRY_CAST(actual_eur - budget_eur AS DECIMAL(18,2)) AS variance_eur,
  CASE WHEN abs(pct_h) < 100000000 THEN CAST(CAST(pct_h AS DECIMAL(38,0)) * 0.01 AS DECIMAL(8,2)) END
    AS variance_pct,
  actual_eur > budget_eur AS over_budget
FROM p
