-- uses: latest_per_transaction, curate_transactions
-- Rows whose latest version came from the spreadsheet, and whose cleaned id its tab lacks.
WITH present AS (
  SELECT DISTINCT regexp_replace(regexp_replace(transaction_id, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g') AS id
  FROM sheet_txn WHERE transaction_id IS NOT NULL
),
gone AS (
  SELECT * FROM latest_per_transaction l
  WHERE _source = 'google_sheets' AND NOT EXISTS (
    SELECT 1 FROM present p WHERE p.id <> ''
      AND p.id = regexp_replace(regexp_replace(l.transaction_id, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g'))
)
-- Ids that differ only in spaces may share a curated row.
SELECT DISTINCT g.transaction_id, c.date, c.merchant, c.type, c.amount_eur, c._ingested_at AS last_loaded
FROM gone g JOIN curate_transactions c
  ON c.transaction_id = trim(g.transaction_id, ' ') AND c._ingested_at = g._ingested_at AND c._source = g._source
  AND coalesce(c.notes, '') = trim(coalesce(g.notes, ''), ' ') AND coalesce(c.merchant, '') = trim(coalesce(g.merchant, ''), ' ')
  AND c.amount IS NOT DISTINCT FROM CASE
    WHEN regexp_full_match(trim(g.amount, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(trim(g.amount, ' ') AS DECIMAL(18,2)) END
