-- uses: current_rows
-- Tags holding at least 1% of their region's tag occurrences, with exact counts.
WITH occ AS (
    SELECT region,
           lower(trim(CASE WHEN length(t) >= 2 AND starts_with(t, '"') AND ends_with(t, '"') THEN substr(t, 2, length(t) - 2) ELSE t END,
                      ' ' || chr(9) || chr(13) || chr(10))) AS tag
    FROM (
        SELECT region, trim(unnest(string_split(coalesce(tags, ''), '|')), ' ' || chr(9) || chr(13) || chr(10)) AS t
        FROM current_rows
    )
),
counts AS (SELECT region, tag, count(*) AS approx_count FROM occ WHERE length(tag) > 0 GROUP BY region, tag)
SELECT region, tag, approx_count FROM counts
WHERE approx_count >= 0.01 * (SELECT sum(approx_count) FROM counts AS c WHERE c.region = counts.region)
