-- uses: cleansed_rows, category_rows
SELECT s.* EXCLUDE (source_file), c.id, c.kind, c.etag, c.snippet_channelid, c.snippet_title, c.snippet_assignable
FROM cleansed_rows AS s JOIN category_rows AS c ON s.category_id = c.id
