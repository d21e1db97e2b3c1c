-- uses: notice_records, category_rows
SELECT object_key, id, kind, etag, snippet_channelid, snippet_title, snippet_assignable
FROM category_rows
WHERE object_key IN (
    SELECT object_key FROM notice_records
    WHERE starts_with(object_key, 'trending/raw_statistics_reference_data/') AND ends_with(object_key, '.json')
)
