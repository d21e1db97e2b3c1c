-- uses: current_rows
SELECT video_id, region, count(DISTINCT trending_date) AS days, min(trending_date) AS first_date, max(trending_date) AS last_date
FROM current_rows GROUP BY video_id, region
