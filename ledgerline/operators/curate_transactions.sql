-- uses: latest_per_transaction
-- One typed EUR row per exact raw id.
WITH s AS (
  SELECT *,
    regexp_replace(date, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS date_s,
    regexp_replace(amount, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS amount_s
  FROM latest_per_transaction
),
typed AS (
  SELECT
    trim(transaction_id, ' ') AS transaction_id,
    CASE WHEN regexp_full_match(date_s, '[0-9]{4}(-[0-9]{1,2}){0,2}')
         THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(split_part(date_s, '-', 1) AS INTEGER),
                CAST(coalesce(nullif(split_part(date_s, '-', 2), ''), '1') AS INTEGER),
                CAST(coalesce(nullif(split_part(date_s, '-', 3), ''), '1') AS INTEGER)) AS DATE)
    END AS date,
    trim(merchant, ' ') AS merchant,
    CASE WHEN regexp_full_match(amount_s, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(amount_s AS DECIMAL(18,2)) END AS amount,
    upper(trim(currency, ' ')) AS currency,
    lower(trim(type, ' ')) AS type,
    nullif(trim(category, ' '), '') AS category,
    nullif(trim(account, ' '), '') AS account,
    nullif(trim(notes, ' '), '') AS notes,
    _source, _ingested_at
  FROM s
)
SELECT t.transaction_id, t.date, t.merchant, t.amount, t.currency,
       TRY_CAST(t.amount * r.rate_to_eur AS DECIMAL(18,4)) AS amount_eur,
       t.type, t.category, t.account, t.notes, t._source, t._ingested_at
FROM typed t LEFT JOIN fx_rates r ON t.currency = r.currency
