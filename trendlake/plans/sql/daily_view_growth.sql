-- uses: current_rows
SELECT video_id, region, trending_date, views,
       lag(trending_date) OVER w AS prev_trending_date,
       views - lag(views) OVER w AS view_gain
FROM current_rows
WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date)
