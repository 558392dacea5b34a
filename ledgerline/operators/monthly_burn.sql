-- uses: curate_transactions
-- Monthly totals per category and type, each with the sum of its calendar year so far: every
-- month is matched with the months of the same year up to itself.
WITH months AS (
  SELECT year(date) AS y, month(date) AS m, strftime(date, '%Y-%m') AS year_month,
         category, type, CAST(sum(amount_eur) AS DECIMAL(18,2)) AS eur
  FROM curate_transactions
  WHERE date IS NOT NULL AND category IS NOT NULL AND amount_eur IS NOT NULL
  GROUP BY ALL
)
SELECT this.year_month, this.category, this.type,
       this.eur AS total_eur,
       CAST(sum(upto.eur) AS DECIMAL(18,2)) AS ytd_total_eur
FROM months AS this
JOIN months AS upto
  ON upto.y = this.y AND upto.m <= this.m AND upto.category = this.category
 AND upto.type IS NOT DISTINCT FROM this.type
GROUP BY this.year_month, this.category, this.type, this.eur
