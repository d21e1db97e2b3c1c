-- uses: doc_elements
-- Elements of the current (latest uploaded) version of every object key.
SELECT el.*
FROM doc_elements AS el
JOIN (SELECT object_key, max(uploaded_at) AS uploaded_at FROM category_docs GROUP BY object_key) AS cur
  ON el.object_key = cur.object_key AND el.uploaded_at = cur.uploaded_at
