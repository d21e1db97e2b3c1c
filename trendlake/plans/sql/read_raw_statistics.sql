-- Every landed row as text; an empty string reads back as null.
SELECT nullif(video_id, '') AS video_id, nullif(trending_date, '') AS trending_date, nullif(title, '') AS title,
       nullif(channel_title, '') AS channel_title, nullif(category_id, '') AS category_id,
       nullif(publish_time, '') AS publish_time, nullif(tags, '') AS tags, nullif(views, '') AS views,
       nullif(likes, '') AS likes, nullif(dislikes, '') AS dislikes, nullif(comment_count, '') AS comment_count,
       nullif(thumbnail_link, '') AS thumbnail_link, nullif(comments_disabled, '') AS comments_disabled,
       nullif(ratings_disabled, '') AS ratings_disabled, nullif(video_error_or_removed, '') AS video_error_or_removed,
       nullif(description, '') AS description, region
FROM trending_rows
