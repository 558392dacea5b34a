-- uses: curate_transactions
-- Monthly totals with today's rates and with EUR 1, USD 0.926, INR 0.011.
WITH rates(currency, rate) AS (
  VALUES ('EUR', CAST(1 AS DECIMAL(10,6))), ('USD', CAST(0.926 AS DECIMAL(10,6))), ('INR', CAST(0.011 AS DECIMAL(10,6)))
),
rows_ AS (
  SELECT c.*, TRY_CAST(c.amount * r.rate AS DECIMAL(18,4)) AS new_eur
  FROM curate_transactions c LEFT JOIN rates r USING (currency) WHERE date IS NOT NULL
),
months AS (
  SELECT strftime(date, '%Y-%m') AS year_month,
    CAST(coalesce(sum(amount_eur) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2)) AS old_income_eur,
    CAST(coalesce(sum(amount_eur) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS old_expense_eur,
    CAST(coalesce(sum(new_eur) FILTER (WHERE type = 'income'), 0) AS DECIMAL(18,2)) AS new_income_eur,
    CAST(coalesce(sum(new_eur) FILTER (WHERE type = 'expense'), 0) AS DECIMAL(18,2)) AS new_expense_eur,
    count(*) FILTER (WHERE amount_eur IS NOT NULL AND new_eur IS NULL) AS unconverted_rows
  FROM rows_ GROUP BY 1
)
SELECT year_month, old_income_eur, old_expense_eur, new_income_eur, new_expense_eur,
  CAST((new_income_eur - new_expense_eur) - (old_income_eur - old_expense_eur) AS DECIMAL(18,2)) AS net_change_eur, unconverted_rows
FROM months
