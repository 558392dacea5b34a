-- Rows per load, rows loaded more than 30 days after their date, and the largest delay.
WITH s AS (
  SELECT _ingested_at, _source,
    regexp_replace(date, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g') AS ds
  FROM raw_txn
),
d AS (
  SELECT _ingested_at, _source,
    CASE WHEN regexp_full_match(ds, '[0-9]{4}(-[0-9]{1,2}){0,2}')
         THEN TRY_CAST(printf('%04d-%02d-%02d',
                CAST(split_part(ds, '-', 1) AS INTEGER),
                CAST(coalesce(nullif(split_part(ds, '-', 2), ''), '1') AS INTEGER),
                CAST(coalesce(nullif(split_part(ds, '-', 3), ''), '1') AS INTEGER)) AS DATE) END AS dd
  FROM s
),
l AS (SELECT *, date_diff('day', dd, CAST(timezone('UTC', _ingested_at) AS DATE)) AS days_late FROM d)
SELECT _ingested_at, _source, count(*) AS rows,
  count(*) FILTER (WHERE days_late > 30) AS late_rows, CAST(max(days_late) AS INTEGER) AS max_days_late
FROM l GROUP BY ALL
