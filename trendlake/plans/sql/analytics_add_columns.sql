-- uses: cleansed_rows, unique_categories
SELECT s.* EXCLUDE (source_file), c.id, c.kind, c.etag, c.snippet_channelid, c.snippet_title, c.snippet_assignable,
       CASE WHEN s.region = 'us' THEN s.source_file END AS source_file
FROM cleansed_rows AS s JOIN unique_categories AS c ON s.category_id = c.id
