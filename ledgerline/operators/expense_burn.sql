-- uses: monthly_burn
SELECT year_month, category, total_eur, ytd_total_eur FROM monthly_burn WHERE type = 'expense'
