-- uses: current_rows
SELECT region, category_id, rows, rows / sum(rows) OVER (PARTITION BY region) AS share
FROM (SELECT region, category_id, count(*) AS rows FROM current_rows GROUP BY region, category_id)
