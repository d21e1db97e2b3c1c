-- uses: current_rows
SELECT video_id, list_sort(list_distinct(list(region))) AS regions, CAST(count(DISTINCT region) AS INTEGER) AS region_count
FROM current_rows GROUP BY video_id HAVING count(DISTINCT region) >= 2
