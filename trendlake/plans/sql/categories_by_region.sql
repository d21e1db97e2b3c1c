-- uses: doc_elements
SELECT region, id, snippet_title, snippet_assignable, object_key
FROM (
    SELECT *, row_number() OVER (PARTITION BY region, id ORDER BY uploaded_at DESC, object_key DESC, pos DESC) AS rn
    FROM doc_elements WHERE region IS NOT NULL AND id IS NOT NULL
)
WHERE rn = 1
