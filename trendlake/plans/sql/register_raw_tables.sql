-- The registered table's columns: the 16 file columns as text, then region, the only partition column.
SELECT CAST(i AS INTEGER) AS position, cols[i] AS column_name, 'string' AS data_type, cols[i] = 'region' AS is_partition
FROM (SELECT ['video_id', 'trending_date', 'title', 'channel_title', 'category_id', 'publish_time', 'tags',
              'views', 'likes', 'dislikes', 'comment_count', 'thumbnail_link', 'comments_disabled',
              'ratings_disabled', 'video_error_or_removed', 'description', 'region'] AS cols) AS c,
     range(1, 18) AS t(i)
