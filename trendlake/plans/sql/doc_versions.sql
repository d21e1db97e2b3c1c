-- Distinct uploaded document versions with what their body parses to.
SELECT object_key, region, uploaded_at, body,
       json_valid(body) AS is_json,
       CASE WHEN json_valid(body) THEN coalesce(json_type(body, '$.items') = 'ARRAY', false) ELSE false END AS has_items
FROM (SELECT DISTINCT object_key, region, uploaded_at, body FROM category_docs)
