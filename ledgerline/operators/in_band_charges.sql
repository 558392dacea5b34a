-- uses: curate_transactions, merchant_medians
-- Expense rows within 2 % of the median, compared in integers: 200 a between 98 s and 102 s.
SELECT c.transaction_id, c.merchant, c.date, strftime(c.date, '%Y-%m') AS year_month, c.amount_eur
FROM curate_transactions c JOIN merchant_medians m ON c.merchant = m.merchant
WHERE c.type = 'expense' AND c.date IS NOT NULL AND c.amount_eur IS NOT NULL
  AND 200 * CAST(c.amount_eur * 10000 AS HUGEINT) >= 98 * CAST(m.median_amount_eur * 20000 AS HUGEINT)
  AND 200 * CAST(c.amount_eur * 10000 AS HUGEINT) <= 102 * CAST(m.median_amount_eur * 20000 AS HUGEINT)
