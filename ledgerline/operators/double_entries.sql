-- uses: curate_transactions
-- Pairs of a spreadsheet row and a CSV row with equal values and dates within three days.
SELECT s.transaction_id AS sheet_id, c.transaction_id AS csv_id, s.merchant,
       s.date AS sheet_date, c.date AS csv_date, s.amount, s.currency
FROM curate_transactions s JOIN curate_transactions c
  ON s.amount = c.amount AND s.currency = c.currency AND s.type = c.type
 AND lower(s.merchant) = lower(c.merchant)
WHERE s._source = 'google_sheets' AND c._source = 'csv_upload'
  AND s.account IS NOT DISTINCT FROM c.account AND abs(s.date - c.date) <= 3
