-- uses: doc_versions
-- One row per items element of every readable version, with its position.
SELECT object_key, region, uploaded_at, pos,
       json_extract_string(e, '$.id') AS id_text,
       CASE WHEN regexp_full_match(trim(json_extract_string(e, '$.id'), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
            THEN try_cast(trim(json_extract_string(e, '$.id'), ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS id,
       json_extract_string(e, '$.kind') AS kind,
       json_extract_string(e, '$.etag') AS etag,
       json_extract_string(e, '$.snippet.channelId') AS snippet_channelid,
       json_extract_string(e, '$.snippet.title') AS snippet_title,
       try_cast(json_extract_string(e, '$.snippet.assignable') AS BOOLEAN) AS snippet_assignable
FROM (
    SELECT object_key, region, uploaded_at, pos, json_extract(body, '$.items[' || pos || ']') AS e
    FROM (
        SELECT object_key, region, uploaded_at, body, unnest(range(CAST(json_array_length(body, '$.items') AS BIGINT))) AS pos
        FROM doc_versions
        WHERE is_json AND has_items
    )
)
