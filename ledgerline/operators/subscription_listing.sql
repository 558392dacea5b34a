-- uses: latest_per_transaction, curate_transactions, merchant_medians, in_band_charges, subscription_tracker
SELECT merchant AS "Merchant", estimated_monthly_cost_eur AS "Monthly Cost (EUR)",
       occurrence_count AS "Months Seen", first_seen AS "First Seen", last_seen AS "Last Seen"
FROM subscription_tracker
