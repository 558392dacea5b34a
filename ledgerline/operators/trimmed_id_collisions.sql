SELECT trim(transaction_id, ' ') AS transaction_id, list_sort(list(DISTINCT transaction_id)) AS raw_ids
FROM raw_txn WHERE transaction_id IS NOT NULL AND trim(transaction_id, ' ') <> ''
GROUP BY 1 HAVING count(DISTINCT transaction_id) >= 2
