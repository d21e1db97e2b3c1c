-- uses: category_rows
SELECT id, kind, etag, snippet_channelid, snippet_title, snippet_assignable FROM category_rows
