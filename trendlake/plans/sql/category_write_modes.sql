-- uses: notice_records, category_rows
-- Both runs' documents with append; those of the last run that found any with overwrite.
SELECT m.write_mode, c.object_key, c.id, c.kind, c.etag, c.snippet_channelid, c.snippet_title, c.snippet_assignable
FROM category_rows AS c
JOIN (
    SELECT 'append' AS write_mode, object_key FROM notice_records
    UNION
    SELECT 'overwrite', object_key FROM notice_records
    WHERE (received_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00') = (
        SELECT coalesce(bool_or(n.received_at >= TIMESTAMPTZ '2025-12-01 00:00:00+00'), false)
        FROM notice_records AS n JOIN category_rows AS r ON n.object_key = r.object_key
        WHERE starts_with(n.object_key, 'trending/raw_statistics_reference_data/') AND ends_with(n.object_key, '.json'))
) AS m ON m.object_key = c.object_key
WHERE starts_with(c.object_key, 'trending/raw_statistics_reference_data/') AND ends_with(c.object_key, '.json')
