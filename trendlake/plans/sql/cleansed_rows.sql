-- Statistics of regions ca, gb and us typed by the cleansing mapping.
SELECT
    video_id, trending_date, title, channel_title,
    CASE WHEN regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS category_id,
    publish_time, tags,
    CASE WHEN regexp_full_match(trim(views, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(views, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(likes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS likes,
    CASE WHEN regexp_full_match(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS dislikes,
    CASE WHEN regexp_full_match(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS comment_count,
    thumbnail_link,
    CASE lower(trim(comments_disabled, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS comments_disabled,
    CASE lower(trim(ratings_disabled, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS ratings_disabled,
    CASE lower(trim(video_error_or_removed, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS video_error_or_removed,
    description,
    region,
    source_file
FROM trending_rows
WHERE region IN ('ca', 'gb', 'us')
