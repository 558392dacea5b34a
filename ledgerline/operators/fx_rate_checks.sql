SELECT 'fx_rates' AS table_name, 'currency' AS column_name, 'not_null' AS check_kind, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS failures FROM fx_rates
UNION ALL SELECT 'fx_rates', 'currency', 'unique', (SELECT count(*) FROM (SELECT currency FROM fx_rates WHERE currency IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fx_rates', 'rate_to_eur', 'expression_is_true', count(*) FILTER (WHERE NOT (rate_to_eur > 0)) FROM fx_rates
