-- Every raw row with its parsed amount, rate and EUR amount.
WITH s AS (
  SELECT transaction_id, _ingested_at, upper(trim(currency, ' ')) AS currency,
    regexp_replace(amount, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS amount_s
  FROM raw_txn
),
t AS (
  SELECT transaction_id, _ingested_at, currency,
    CASE WHEN regexp_full_match(amount_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount_s AS DECIMAL(18,2)) END AS amount
  FROM s
)
SELECT t.transaction_id, t._ingested_at, t.currency, t.amount, r.rate_to_eur,
       TRY_CAST(t.amount * r.rate_to_eur AS DECIMAL(18,4)) AS amount_eur
FROM t LEFT JOIN fx_rates r ON t.currency = r.currency
