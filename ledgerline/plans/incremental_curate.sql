-- uses: latest_per_transaction, curate_transactions
-- Merging the later rows gives exactly the curated table over all rows.
SELECT * FROM curate_transactions
