-- uses: current_rows
SELECT region, trending_date, count(*) AS new_videos
FROM (SELECT video_id, region, min(trending_date) AS trending_date FROM current_rows GROUP BY video_id, region)
GROUP BY region, trending_date
