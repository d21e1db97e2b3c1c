-- uses: current_rows
SELECT video_id, region, trending_date, title, channel_title, category_id, views, likes, dislikes, comment_count
FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date DESC) AS rn FROM current_rows)
WHERE rn = 1
