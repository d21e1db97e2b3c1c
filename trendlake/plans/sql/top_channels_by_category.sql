-- uses: current_rows
SELECT category_id, CAST(rank AS INTEGER) AS rank, channel_title, videos, rows
FROM (
    SELECT category_id, channel_title, videos, rows,
           row_number() OVER (PARTITION BY category_id ORDER BY videos DESC, rows DESC, channel_title ASC) AS rank
    FROM (
        SELECT category_id, channel_title, count(DISTINCT video_id) AS videos, count(*) AS rows
        FROM current_rows WHERE category_id IS NOT NULL AND channel_title IS NOT NULL
        GROUP BY category_id, channel_title
    )
) WHERE rank <= 5
