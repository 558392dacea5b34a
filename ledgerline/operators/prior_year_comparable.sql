-- uses: income_vs_expense
-- As of 2026-06-15: 2025 rows whose month number occurs in 2026.
SELECT * FROM income_vs_expense p
WHERE substr(p.year_month, 1, 4) = '2025'
  AND substr(p.year_month, 6, 2) IN (
    SELECT substr(year_month, 6, 2) FROM income_vs_expense WHERE substr(year_month, 1, 4) = '2026')
