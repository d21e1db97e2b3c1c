-- uses: doc_elements
SELECT region, id, snippet_title, min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at,
       count(DISTINCT (object_key, uploaded_at)) AS versions
FROM doc_elements
WHERE region IS NOT NULL AND id IS NOT NULL AND snippet_title IS NOT NULL
GROUP BY region, id, snippet_title
