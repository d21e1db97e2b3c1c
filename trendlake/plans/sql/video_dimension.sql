-- uses: current_rows
SELECT a.video_id, a.first_trending_date, a.last_trending_date, a.regions, a.trending_days,
       l.title, l.channel_title, l.category_id
FROM (
    SELECT video_id, min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date,
           list_sort(list_distinct(list(region))) AS regions, count(DISTINCT trending_date) AS trending_days
    FROM current_rows GROUP BY video_id
) AS a
JOIN (
    SELECT video_id, title, channel_title, category_id,
           row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, landed_at DESC, region ASC) AS rn
    FROM current_rows
) AS l ON a.video_id = l.video_id AND l.rn = 1
