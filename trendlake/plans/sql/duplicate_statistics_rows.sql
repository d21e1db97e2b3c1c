SELECT video_id, trending_date, region, source_file, count(*) AS copies
FROM trending_rows
GROUP BY video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes,
         comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description,
         region, source_file, landed_at
HAVING count(*) > 1
