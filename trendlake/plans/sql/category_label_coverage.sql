-- uses: current_rows, doc_elements
WITH titles AS (
    SELECT region, id FROM (
        SELECT *, row_number() OVER (PARTITION BY region, id ORDER BY uploaded_at DESC, object_key DESC, pos DESC) AS rn
        FROM doc_elements WHERE region IS NOT NULL AND id IS NOT NULL
    ) WHERE rn = 1 AND snippet_title IS NOT NULL
)
SELECT c.region, count(*) AS rows, count(t.id) AS labelled, count(t.id) / count(*) AS share
FROM current_rows AS c LEFT JOIN titles AS t ON t.region = c.region AND t.id = c.category_id
GROUP BY c.region
