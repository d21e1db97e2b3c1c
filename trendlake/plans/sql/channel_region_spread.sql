-- uses: current_rows
SELECT channel_title, region, rows, rows / sum(rows) OVER (PARTITION BY channel_title) AS share
FROM (SELECT channel_title, region, count(*) AS rows FROM current_rows WHERE channel_title IS NOT NULL GROUP BY channel_title, region)
