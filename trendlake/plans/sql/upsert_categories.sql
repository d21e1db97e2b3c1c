-- uses: doc_elements
SELECT id, snippet_title, snippet_assignable, snippet_channelid, object_key, uploaded_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY uploaded_at DESC, object_key DESC, pos DESC) AS rn
    FROM doc_elements WHERE id IS NOT NULL
)
WHERE rn = 1
