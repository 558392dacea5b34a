-- uses: curate_transactions
-- Months whose median charge differs by over 2 % from the month before, both prices holding for three months.
WITH prices AS (
  SELECT merchant, currency, strftime(date, '%Y-%m') AS year_month,
    -- Twice the median in cents, so that the mean of two middle values stays exact.
    list_sort(list(CAST(amount * 100 AS BIGINT))) AS l,
    l[(len(l) + 1) // 2] + l[len(l) // 2 + 1] AS p
  FROM curate_transactions
  WHERE type = 'expense' AND merchant IS NOT NULL AND date IS NOT NULL AND currency IS NOT NULL AND amount > 0
  GROUP BY ALL
),
around AS (
  SELECT merchant, currency, year_month, p, lag(p) OVER w AS q, lag(p, 2) OVER w AS q2, lag(p, 3) OVER w AS q3,
    lead(p) OVER w AS n1, lead(p, 2) OVER w AS n2
  FROM prices WINDOW w AS (PARTITION BY merchant, currency ORDER BY year_month)
)
SELECT merchant, currency, year_month, CAST(q * 0.005 AS DECIMAL(20,3)) AS old_price, CAST(p * 0.005 AS DECIMAL(20,3)) AS new_price
FROM around
WHERE 50 * abs(p - q) > q AND 50 * abs(n1 - p) <= p AND 50 * abs(n2 - p) <= p AND 50 * abs(q2 - q) <= q AND 50 * abs(q3 - q) <= q
