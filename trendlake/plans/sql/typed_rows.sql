-- Raw statistics rows typed by the reading rules (DuckDB).
-- trim = strip ASCII space, tab, CR, LF; integers are a sign and 1-19 digits;
-- booleans are true/false in any case; dates are real YYYY-MM-DD days;
-- publish_time is UTC in either of its two layouts.
SELECT
    trim(video_id, ' ' || chr(9) || chr(13) || chr(10)) AS video_id,
    CASE WHEN regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trending_date AS DATE) END AS trending_date,
    region,
    trim(title, ' ' || chr(9) || chr(13) || chr(10)) AS title,
    trim(channel_title, ' ' || chr(9) || chr(13) || chr(10)) AS channel_title,
    CASE WHEN regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS category_id,
    timezone('UTC', CASE
        WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ')
        WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(publish_time, '%Y-%m-%d %H:%M:%S')
    END) AS publish_time,
    tags,
    CASE WHEN regexp_full_match(trim(views, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(views, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS views,
    CASE WHEN regexp_full_match(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(likes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS likes,
    CASE WHEN regexp_full_match(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS dislikes,
    CASE WHEN regexp_full_match(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
         THEN try_cast(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS comment_count,
    CASE lower(trim(comments_disabled, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS comments_disabled,
    CASE lower(trim(ratings_disabled, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS ratings_disabled,
    CASE lower(trim(video_error_or_removed, ' ' || chr(9) || chr(13) || chr(10))) WHEN 'true' THEN true WHEN 'false' THEN false END AS video_error_or_removed,
    description,
    source_file,
    landed_at,
    title AS raw_title
FROM trending_rows
