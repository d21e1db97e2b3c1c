SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes,
       comment_count, thumbnail_link, comments_disabled, ratings_disabled, video_error_or_removed, description,
       region, source_file, landed_at, reasons
FROM (
    SELECT *, list_filter([
        CASE WHEN length(trim(category_id, ' ' || chr(9) || chr(13) || chr(10))) > 0
              AND NOT coalesce(regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
                               AND try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL, false)
             THEN 'bad_category_id' END,
        CASE WHEN list_bool_or([
                 length(trim(x, ' ' || chr(9) || chr(13) || chr(10))) > 0
                 AND NOT coalesce(regexp_full_match(trim(x, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
                                  AND try_cast(trim(x, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) >= 0, false)
                 FOR x IN [views, likes, dislikes, comment_count]])
             THEN 'bad_count' END,
        CASE WHEN list_bool_or([
                 x IS NOT NULL
                 AND lower(trim(x, ' ' || chr(9) || chr(13) || chr(10))) NOT IN ('true', 'false')
                 FOR x IN [comments_disabled, ratings_disabled, video_error_or_removed]])
             THEN 'bad_flag' END,
        CASE WHEN publish_time IS NOT NULL
              AND NOT coalesce((regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
                                AND try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL)
                            OR (regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                AND try_strptime(publish_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false)
             THEN 'bad_publish_time' END,
        CASE WHEN NOT coalesce(regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(trending_date AS DATE) IS NOT NULL, false)
             THEN 'bad_trending_date' END,
        CASE WHEN coalesce(length(trim(video_id, ' ' || chr(9) || chr(13) || chr(10))), 0) = 0 THEN 'missing_video_id' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM trending_rows
)
WHERE len(reasons) > 0
