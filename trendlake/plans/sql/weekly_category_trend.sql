-- uses: current_rows
WITH weekly AS (
    SELECT region, category_id, CAST(trending_date - CAST(isodow(trending_date) - 1 AS INTEGER) AS DATE) AS week_start,
           count(*) AS rows, count(DISTINCT video_id) AS videos
    FROM current_rows GROUP BY ALL
)
SELECT w.region, w.category_id, w.week_start, w.rows, w.videos,
       CASE WHEN w.week_start = (SELECT min(week_start) FROM weekly) THEN NULL ELSE w.rows - coalesce(p.rows, 0) END AS change
FROM weekly AS w
LEFT JOIN weekly AS p
  ON p.region = w.region AND p.category_id IS NOT DISTINCT FROM w.category_id AND p.week_start = CAST(w.week_start - 7 AS DATE)
