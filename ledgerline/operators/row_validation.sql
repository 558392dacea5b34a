-- The first failing rule per tab row; clean() strips Python white space, then deletes controls.
WITH c AS (
  SELECT row_no, coalesce(date, '') AS date_raw,
    regexp_replace(regexp_replace(coalesce(transaction_id, ''), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g') AS tid,
    upper(regexp_replace(regexp_replace(coalesce(currency, ''), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g')) AS cur,
    lower(regexp_replace(regexp_replace(coalesce(type, ''), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), '[\x00-\x1f\x7f]', '', 'g')) AS typ,
    regexp_replace(coalesce(amount, ''), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS amt
  FROM sheet_txn
),
v AS (
  SELECT *,
    coalesce(CASE WHEN regexp_full_match(amt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(amt AS DECIMAL(18,2)) > 0 END, false) AS amount_ok,
    coalesce(regexp_full_match(date_raw, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(date_raw, '0000')
      AND TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(date_raw, '-', 1) AS INTEGER),
                   TRY_CAST(split_part(date_raw, '-', 2) AS INTEGER), TRY_CAST(split_part(date_raw, '-', 3) AS INTEGER)) AS DATE) IS NOT NULL,
      false) AS date_ok
  FROM c
)
SELECT row_no,
  CASE WHEN tid = '' THEN 'empty_id'
       WHEN cur NOT IN ('EUR', 'USD', 'INR') THEN 'currency'
       WHEN typ NOT IN ('income', 'expense') THEN 'type'
       WHEN NOT amount_ok THEN 'amount'
       WHEN NOT date_ok THEN 'date' END AS reason
FROM v
