-- uses: typed_rows
-- The last row of each observation and landing day, with the views of its day before.
-- Rows equal in landing time, views and title are told apart by their other values, nulls last.
SELECT changed_on, CASE WHEN lag(changed_on) OVER history IS NULL THEN 'insert' ELSE 'update' END AS change,
       lag(views) OVER history AS previous_views,
       video_id, trending_date, region, title, channel_title, category_id, publish_time, tags,
       views, likes, dislikes, comment_count, comments_disabled, ratings_disabled,
       video_error_or_removed, description, source_file, landed_at
FROM (
    SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS changed_on, row_number() OVER (
        PARTITION BY video_id, trending_date, region, CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
        ORDER BY landed_at DESC, views DESC NULLS LAST, raw_title DESC NULLS LAST,
                 channel_title DESC NULLS LAST, category_id DESC NULLS LAST, publish_time DESC NULLS LAST,
                 likes DESC NULLS LAST, dislikes DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
    FROM typed_rows
    WHERE length(video_id) > 0 AND trending_date IS NOT NULL
)
WHERE rn = 1
WINDOW history AS (PARTITION BY video_id, trending_date, region ORDER BY changed_on)
