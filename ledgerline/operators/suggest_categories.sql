-- uses: curate_transactions
-- The most frequent category of the same merchant and type, ranked; the smallest on a tie.
WITH votes AS (
  SELECT merchant, type, category, count(*) AS n,
         row_number() OVER (PARTITION BY merchant, type ORDER BY count(*) DESC, category) AS place,
         CAST(sum(count(*)) OVER (PARTITION BY merchant, type) AS BIGINT) AS total
  FROM curate_transactions WHERE category IS NOT NULL GROUP BY merchant, type, category
)
SELECT t.transaction_id, t.merchant, t.type, t.amount_eur, v.category AS suggested_category,
       coalesce(v.n, 0) AS matching_rows, coalesce(v.total, 0) AS evidence_rows
FROM curate_transactions t
LEFT JOIN votes v ON v.merchant = t.merchant AND v.type = t.type AND v.place = 1
WHERE t.category IS NULL
