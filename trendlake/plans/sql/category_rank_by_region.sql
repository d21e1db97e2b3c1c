-- uses: current_rows
SELECT region, category_id, videos, total_views,
       CAST(dense_rank() OVER (PARTITION BY region ORDER BY total_views DESC) AS INTEGER) AS rank
FROM (
    SELECT region, category_id, count(*) AS videos, CAST(sum(views) AS BIGINT) AS total_views
    FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date DESC) AS rn FROM current_rows)
    WHERE rn = 1 AND category_id IS NOT NULL AND views IS NOT NULL
    GROUP BY region, category_id
)
