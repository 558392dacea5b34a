-- uses: monthly_burn
SELECT year_month, category, CAST(sum(total_eur) AS DECIMAL(18,2)) AS actual_eur
FROM monthly_burn WHERE type = 'expense' GROUP BY ALL
