-- uses: latest_per_transaction, curate_transactions, income_vs_expense
SELECT * FROM income_vs_expense
