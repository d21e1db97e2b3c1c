-- uses: category_rows
-- One category row per non-null id: smallest title, kind, etag, channel id,
-- assignable (false first), nulls last.
SELECT id, kind, etag, snippet_channelid, snippet_title, snippet_assignable
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY snippet_title ASC NULLS LAST, kind ASC NULLS LAST, etag ASC NULLS LAST,
                 snippet_channelid ASC NULLS LAST, snippet_assignable ASC NULLS LAST) AS rn
    FROM category_rows
    WHERE id IS NOT NULL
)
WHERE rn = 1
