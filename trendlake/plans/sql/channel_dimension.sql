-- uses: current_rows
SELECT a.channel_title, a.videos, a.rows, a.regions, a.first_trending_date, a.last_trending_date, m.category_id AS main_category_id
FROM (
    SELECT channel_title, count(DISTINCT video_id) AS videos, count(*) AS rows,
           list_sort(list_distinct(list(region))) AS regions,
           min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date
    FROM current_rows WHERE channel_title IS NOT NULL GROUP BY channel_title
) AS a
LEFT JOIN (
    SELECT channel_title, category_id,
           row_number() OVER (PARTITION BY channel_title ORDER BY count(*) DESC, category_id ASC) AS rn
    FROM current_rows WHERE channel_title IS NOT NULL AND category_id IS NOT NULL
    GROUP BY channel_title, category_id
) AS m ON a.channel_title = m.channel_title AND m.rn = 1
