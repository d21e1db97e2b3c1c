SELECT region, count(*) AS rows FROM trending_rows GROUP BY region
