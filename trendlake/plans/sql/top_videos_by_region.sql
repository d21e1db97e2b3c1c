-- uses: current_rows
SELECT region, CAST(rank AS INTEGER) AS rank, video_id, title, channel_title, peak_views
FROM (
    SELECT region, video_id, title, channel_title, views AS peak_views,
           row_number() OVER (PARTITION BY region ORDER BY views DESC, video_id ASC) AS rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY views DESC, trending_date ASC) AS pk
        FROM current_rows WHERE views IS NOT NULL
    ) WHERE pk = 1
) WHERE rank <= 10
