-- uses: current_rows, category_rows
SELECT region, category_id, count(*) AS rows, count(DISTINCT video_id) AS videos
FROM current_rows
WHERE category_id IS NULL OR category_id NOT IN (SELECT id FROM category_rows WHERE id IS NOT NULL)
GROUP BY region, category_id
