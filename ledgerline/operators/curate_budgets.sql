-- One typed budget per raw row with a usable category.
WITH s AS (
  SELECT trim(category, ' ') AS category,
    regexp_replace(monthly_budget_eur, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS b
  FROM raw_budgets
  WHERE category IS NOT NULL AND trim(category, ' ') <> '' AND monthly_budget_eur IS NOT NULL
)
SELECT category,
  CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(b AS DECIMAL(18,2)) END AS monthly_budget_eur
FROM s
