-- Raw rows with their own or their thumbnail's video id, typed values, and counts with thousands separators.
SELECT source_file, landed_at, region, trending_date,
       coalesce(own_id, thumbnail_id) AS video_id,
       own_id IS NULL AND thumbnail_id IS NOT NULL AS from_thumbnail,
       CASE WHEN regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') THEN try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS category_id,
       CASE WHEN regexp_full_match(trim(views, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') THEN try_cast(trim(views, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS views,
       CASE WHEN regexp_full_match(trim(views, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN try_cast(replace(trim(views, ' ' || chr(9) || chr(13) || chr(10)), ',', '') AS BIGINT) END AS grouped_views,
       CASE WHEN regexp_full_match(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') THEN try_cast(trim(likes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS likes,
       CASE WHEN regexp_full_match(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN try_cast(replace(trim(likes, ' ' || chr(9) || chr(13) || chr(10)), ',', '') AS BIGINT) END AS grouped_likes,
       CASE WHEN regexp_full_match(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') THEN try_cast(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS dislikes,
       CASE WHEN regexp_full_match(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN try_cast(replace(trim(dislikes, ' ' || chr(9) || chr(13) || chr(10)), ',', '') AS BIGINT) END AS grouped_dislikes,
       CASE WHEN regexp_full_match(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}') THEN try_cast(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS comment_count,
       CASE WHEN regexp_full_match(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,3}(,[0-9]{3})+') THEN try_cast(replace(trim(comment_count, ' ' || chr(9) || chr(13) || chr(10)), ',', '') AS BIGINT) END AS grouped_comment_count
FROM (
    SELECT *, nullif(trim(video_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS own_id,
           nullif(trim(regexp_extract(thumbnail_link, '^(?s:.*?)/vi/([^/]*)/', 1), ' ' || chr(9) || chr(13) || chr(10)), '') AS thumbnail_id
    FROM trending_rows
)
