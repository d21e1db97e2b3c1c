-- uses: current_rows
SELECT category_id, count(*) AS videos, count(*) FILTER (WHERE c) AS comments_off, count(*) FILTER (WHERE r) AS ratings_off,
       count(*) FILTER (WHERE c) / count(*) AS comments_off_share, count(*) FILTER (WHERE r) / count(*) AS ratings_off_share
FROM (
    SELECT category_id, video_id, bool_or(coalesce(comments_disabled, false)) AS c, bool_or(coalesce(ratings_disabled, false)) AS r
    FROM current_rows GROUP BY category_id, video_id
)
GROUP BY category_id
