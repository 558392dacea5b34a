-- uses: latest_per_transaction, curate_transactions, monthly_burn
SELECT * FROM monthly_burn
