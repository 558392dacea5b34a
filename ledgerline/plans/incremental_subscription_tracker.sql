-- uses: latest_per_transaction, curate_transactions, merchant_medians, in_band_charges, subscription_tracker
SELECT * FROM subscription_tracker
