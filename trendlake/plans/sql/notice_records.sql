-- One row per record of every notification payload; a key with a bare '%'
-- does not decode and stays as it is.
SELECT notice_id, received_at, record_index, bucket, raw_key, sequencer,
       CASE WHEN regexp_matches(raw_key, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') THEN raw_key
            ELSE url_decode(replace(raw_key, '+', ' ')) END AS object_key,
       event_time
FROM (
    SELECT notice_id, received_at, record_index,
           json_extract_string(r, '$.s3.bucket.name') AS bucket,
           json_extract_string(r, '$.s3.object.key') AS raw_key,
           json_extract_string(r, '$.s3.object.sequencer') AS sequencer,
           timezone('UTC', try_strptime(json_extract_string(r, '$.eventTime'), '%Y-%m-%dT%H:%M:%S.%gZ')) AS event_time
    FROM (
        SELECT notice_id, received_at, record_index, json_extract(payload, '$.Records[' || record_index || ']') AS r
        FROM (
            SELECT notice_id, received_at, payload,
                   unnest(range(CAST(coalesce(json_array_length(payload, '$.Records'), 0) AS BIGINT))) AS record_index
            FROM upload_notices
        )
    )
)
