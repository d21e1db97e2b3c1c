-- uses: cleansed_rows, notice_records, category_rows
-- Statistics with one category row per id, from the documents that notifications name.
SELECT s.* EXCLUDE (source_file), c.id, c.kind, c.etag, c.snippet_channelid, c.snippet_title, c.snippet_assignable
FROM cleansed_rows AS s
JOIN (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY snippet_title ASC NULLS LAST, kind ASC NULLS LAST, etag ASC NULLS LAST,
                 snippet_channelid ASC NULLS LAST, snippet_assignable ASC NULLS LAST) AS rn
    FROM category_rows
    WHERE id IS NOT NULL AND object_key IN (
        SELECT object_key FROM notice_records
        WHERE starts_with(object_key, 'trending/raw_statistics_reference_data/') AND ends_with(object_key, '.json'))
) AS c ON s.category_id = c.id AND c.rn = 1
