-- uses: category_rows
SELECT id, list_sort(list_distinct(list(snippet_title))) AS titles, count(DISTINCT object_key) AS documents
FROM category_rows WHERE id IS NOT NULL
GROUP BY id HAVING count(DISTINCT snippet_title) >= 2
