-- uses: cleansed_rows, unique_categories, typed_rows
SELECT s.* EXCLUDE (source_file), c.id, c.kind, c.etag, c.snippet_channelid, c.snippet_title, c.snippet_assignable
FROM cleansed_rows AS s JOIN unique_categories AS c ON s.category_id = c.id
WHERE coalesce(trim(s.video_id, ' ' || chr(9) || chr(13) || chr(10)), '') NOT IN (
    SELECT video_id FROM typed_rows WHERE video_error_or_removed AND length(video_id) > 0)
