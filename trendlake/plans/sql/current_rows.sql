-- uses: typed_rows
-- One current row per (video_id, trending_date, region): latest landed_at,
-- then larger views (nulls lowest), then larger raw title.
SELECT video_id, trending_date, region, title, channel_title, category_id, publish_time, tags,
       views, likes, dislikes, comment_count, comments_disabled, ratings_disabled,
       video_error_or_removed, description, source_file, landed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY video_id, trending_date, region
        ORDER BY landed_at DESC, views DESC NULLS LAST, raw_title DESC NULLS LAST) AS rn
    FROM typed_rows
    WHERE length(video_id) > 0 AND trending_date IS NOT NULL
)
WHERE rn = 1
