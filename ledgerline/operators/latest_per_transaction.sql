-- The latest raw row per exact id; ties broken by source, then the raw columns, NULL lowest.
SELECT transaction_id, date, merchant, amount, currency, type, category, account, notes,
       _source, _ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _ingested_at DESC NULLS LAST, _source DESC NULLS LAST,
             transaction_id DESC NULLS LAST, date DESC NULLS LAST, merchant DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, type DESC NULLS LAST,
             category DESC NULLS LAST, account DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM raw_txn
  WHERE transaction_id IS NOT NULL AND trim(transaction_id, ' ') <> ''
)
WHERE rn = 1
