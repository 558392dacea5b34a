-- uses: budget_variance
-- As of 2026-06-15.
WITH m AS (SELECT DISTINCT year_month FROM budget_variance),
d AS (SELECT coalesce(max(year_month) FILTER (WHERE year_month = '2026-06'), max(year_month)) AS dm FROM m)
SELECT year_month, year_month = dm AS is_default FROM m, d
