-- uses: current_rows
-- The different normalised tags of each video over all its current rows.
SELECT DISTINCT video_id, tag
FROM (
    SELECT video_id,
           lower(trim(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, length(t) - 2) ELSE t END,
                      ' ' || chr(9) || chr(13) || chr(10))) AS tag
    FROM (
        SELECT video_id, trim(unnest(string_split(coalesce(tags, ''), '|')), ' ' || chr(9) || chr(13) || chr(10)) AS t
        FROM current_rows
    )
)
WHERE length(tag) > 0
