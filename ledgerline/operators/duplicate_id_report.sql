SELECT transaction_id, count(*) AS row_count, count(DISTINCT _ingested_at) AS loads,
  count(DISTINCT (date, merchant, amount, currency, type, category, account, notes)) AS versions,
  count(DISTINCT _source) AS sources
FROM raw_txn GROUP BY transaction_id HAVING count(*) > 1
