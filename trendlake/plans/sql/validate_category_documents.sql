-- uses: doc_versions
WITH elements AS (
    SELECT object_key, uploaded_at,
           count(*) FILTER (WHERE NOT coalesce(
               regexp_full_match(trim(json_extract_string(body, '$.items[' || pos || '].id'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
               AND try_cast(trim(json_extract_string(body, '$.items[' || pos || '].id'), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) IS NOT NULL,
               false)) AS bad_ids,
           count(*) AS item_count
    FROM (
        SELECT object_key, uploaded_at, body, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos
        FROM doc_versions WHERE has_items
    )
    GROUP BY object_key, uploaded_at
)
SELECT v.object_key, v.uploaded_at, v.is_json, v.has_items,
       CASE WHEN v.has_items THEN CAST(coalesce(e.item_count, 0) AS INTEGER) END AS item_count,
       CASE WHEN v.has_items THEN CAST(coalesce(e.bad_ids, 0) AS INTEGER) END AS bad_ids,
       v.is_json AND v.has_items AS readable
FROM doc_versions AS v
LEFT JOIN elements AS e ON e.object_key = v.object_key AND e.uploaded_at = v.uploaded_at
