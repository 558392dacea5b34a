-- uses: curate_transactions
-- Exact median per merchant, from integer ten-thousandths of a euro.
WITH e AS (
  SELECT merchant, CAST(amount_eur * 10000 AS HUGEINT) AS u
  FROM curate_transactions
  WHERE type = 'expense' AND merchant IS NOT NULL AND date IS NOT NULL AND amount_eur IS NOT NULL
),
r AS (
  SELECT merchant, u, row_number() OVER (PARTITION BY merchant ORDER BY u) AS rn,
         count(*) OVER (PARTITION BY merchant) AS n
  FROM e
)
SELECT merchant, CAST(max(n) AS BIGINT) AS expense_count,
  CAST(CAST(sum(u) FILTER (WHERE rn = (n + 1) // 2) + sum(u) FILTER (WHERE rn = n // 2 + 1) AS DECIMAL(38,0))
       * 0.00005 AS DECIMAL(20,5)) AS median_amount_eur
FROM r GROUP BY merchant
