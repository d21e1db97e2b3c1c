-- uses: current_rows
SELECT video_id, first_trending_date, publish_time,
       CAST(first_trending_date - CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS days_to_trend
FROM (SELECT video_id, min(trending_date) AS first_trending_date, min(publish_time) AS publish_time FROM current_rows GROUP BY video_id)
