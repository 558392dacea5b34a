-- uses: income_vs_expense
SELECT year_month, 'Income' AS metric, total_income_eur AS eur FROM income_vs_expense
UNION ALL SELECT year_month, 'Expense', total_expense_eur FROM income_vs_expense
UNION ALL SELECT year_month, 'Net', net_eur FROM income_vs_expense
