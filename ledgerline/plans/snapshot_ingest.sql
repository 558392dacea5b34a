-- uses: row_validation, sanitize_rows
-- Valid tab rows, stamped with the load run of 2026-08-20 00:00 UTC.
SELECT transaction_id, date, merchant, amount, currency, type, category, account, notes,
  'google_sheets' AS _source, TIMESTAMPTZ '2026-08-20 00:00:00+00' AS _ingested_at
FROM sanitize_rows
