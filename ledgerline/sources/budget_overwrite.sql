-- Every budgets-tab row, category cleaned, stamped with the load run of 2026-08-20 00:00 UTC.
SELECT
  regexp_replace(regexp_replace(coalesce(category, ''), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g') AS category,
  coalesce(monthly_budget_eur, '') AS monthly_budget_eur,
  TIMESTAMPTZ '2026-08-20 00:00:00+00' AS _ingested_at
FROM budget_tab
