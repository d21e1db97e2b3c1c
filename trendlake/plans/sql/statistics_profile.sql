-- One row per raw column: rows, nulls, blank values, values breaking the column's reading rule, distinct values.
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(empties AS BIGINT) AS empties,
       CAST(invalid AS BIGINT) AS invalid, CAST(distinct_values AS BIGINT) AS distinct_values
FROM (
SELECT 'video_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE video_id IS NULL) AS nulls,
       count(*) FILTER (WHERE video_id IS NOT NULL AND length(trim(video_id, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE video_id IS NOT NULL AND length(trim(video_id, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT video_id) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'trending_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE trending_date IS NULL) AS nulls,
       count(*) FILTER (WHERE trending_date IS NOT NULL AND length(trim(trending_date, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE trending_date IS NOT NULL AND length(trim(trending_date, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(trending_date AS DATE) IS NOT NULL, false)) AS invalid,
       count(DISTINCT trending_date) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE title IS NULL) AS nulls,
       count(*) FILTER (WHERE title IS NOT NULL AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE title IS NOT NULL AND length(trim(title, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT title) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'channel_title' AS column_name, count(*) AS rows, count(*) FILTER (WHERE channel_title IS NULL) AS nulls,
       count(*) FILTER (WHERE channel_title IS NOT NULL AND length(trim(channel_title, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE channel_title IS NOT NULL AND length(trim(channel_title, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT channel_title) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'category_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category_id IS NULL) AS nulls,
       count(*) FILTER (WHERE category_id IS NOT NULL AND length(trim(category_id, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE category_id IS NOT NULL AND length(trim(category_id, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') AND try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)) AS invalid,
       count(DISTINCT category_id) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'publish_time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE publish_time IS NULL) AS nulls,
       count(*) FILTER (WHERE publish_time IS NOT NULL AND length(trim(publish_time, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE publish_time IS NOT NULL AND length(trim(publish_time, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce((regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') AND try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL) OR (regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(publish_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)) AS invalid,
       count(DISTINCT publish_time) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'tags' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tags IS NULL) AS nulls,
       count(*) FILTER (WHERE tags IS NOT NULL AND length(trim(tags, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE tags IS NOT NULL AND length(trim(tags, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT tags) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'views' AS column_name, count(*) AS rows, count(*) FILTER (WHERE views IS NULL) AS nulls,
       count(*) FILTER (WHERE views IS NOT NULL AND length(trim(views, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE views IS NOT NULL AND length(trim(views, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trim(views, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') AND try_cast(trim(views, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)) AS invalid,
       count(DISTINCT views) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'likes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE likes IS NULL) AS nulls,
       count(*) FILTER (WHERE likes IS NOT NULL AND length(trim(likes, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE likes IS NOT NULL AND length(trim(likes, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') AND try_cast(trim(likes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)) AS invalid,
       count(DISTINCT likes) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'dislikes' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dislikes IS NULL) AS nulls,
       count(*) FILTER (WHERE dislikes IS NOT NULL AND length(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE dislikes IS NOT NULL AND length(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') AND try_cast(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)) AS invalid,
       count(DISTINCT dislikes) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'comment_count' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comment_count IS NULL) AS nulls,
       count(*) FILTER (WHERE comment_count IS NOT NULL AND length(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE comment_count IS NOT NULL AND length(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND NOT coalesce(regexp_full_match(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') AND try_cast(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)) AS invalid,
       count(DISTINCT comment_count) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'thumbnail_link' AS column_name, count(*) AS rows, count(*) FILTER (WHERE thumbnail_link IS NULL) AS nulls,
       count(*) FILTER (WHERE thumbnail_link IS NOT NULL AND length(trim(thumbnail_link, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE thumbnail_link IS NOT NULL AND length(trim(thumbnail_link, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT thumbnail_link) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'comments_disabled' AS column_name, count(*) AS rows, count(*) FILTER (WHERE comments_disabled IS NULL) AS nulls,
       count(*) FILTER (WHERE comments_disabled IS NOT NULL AND length(trim(comments_disabled, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE comments_disabled IS NOT NULL AND length(trim(comments_disabled, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND lower(trim(comments_disabled, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('true', 'false')) AS invalid,
       count(DISTINCT comments_disabled) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'ratings_disabled' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ratings_disabled IS NULL) AS nulls,
       count(*) FILTER (WHERE ratings_disabled IS NOT NULL AND length(trim(ratings_disabled, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE ratings_disabled IS NOT NULL AND length(trim(ratings_disabled, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND lower(trim(ratings_disabled, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('true', 'false')) AS invalid,
       count(DISTINCT ratings_disabled) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'video_error_or_removed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE video_error_or_removed IS NULL) AS nulls,
       count(*) FILTER (WHERE video_error_or_removed IS NOT NULL AND length(trim(video_error_or_removed, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE video_error_or_removed IS NOT NULL AND length(trim(video_error_or_removed, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND lower(trim(video_error_or_removed, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('true', 'false')) AS invalid,
       count(DISTINCT video_error_or_removed) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE description IS NULL) AS nulls,
       count(*) FILTER (WHERE description IS NOT NULL AND length(trim(description, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE description IS NOT NULL AND length(trim(description, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT description) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'region' AS column_name, count(*) AS rows, count(*) FILTER (WHERE region IS NULL) AS nulls,
       count(*) FILTER (WHERE region IS NOT NULL AND length(trim(region, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE region IS NOT NULL AND length(trim(region, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT region) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'source_file' AS column_name, count(*) AS rows, count(*) FILTER (WHERE source_file IS NULL) AS nulls,
       count(*) FILTER (WHERE source_file IS NOT NULL AND length(trim(source_file, ' ' || chr(9) || chr(13) || chr(10))) = 0) AS empties,
       count(*) FILTER (WHERE source_file IS NOT NULL AND length(trim(source_file, ' ' || chr(9) || chr(13) || chr(10))) > 0 AND false) AS invalid,
       count(DISTINCT source_file) AS distinct_values
FROM trending_rows
UNION ALL
SELECT 'landed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE landed_at IS NULL) AS nulls, 0 AS empties, 0 AS invalid, count(DISTINCT landed_at) AS distinct_values FROM trending_rows
)
