-- uses: category_rows
SELECT a.title, a.category_id, b.snippet_title
FROM (
    SELECT title, region,
           CASE WHEN regexp_full_match(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)), '[+-]?[0-9]{1,19}')
                THEN try_cast(trim(category_id, ' ' || chr(9) || chr(13) || chr(10)) AS BIGINT) END AS category_id
    FROM trending_rows
) AS a
JOIN category_rows AS b ON a.category_id = b.id
WHERE a.region = 'us'
