-- uses: cleansed_rows, category_rows
SELECT l.region, l.landed_rows,
       coalesce(c.cleansed_rows, 0)::BIGINT AS cleansed_rows,
       coalesce(c.no_category_rows, 0)::BIGINT AS no_category_rows,
       coalesce(c.unmatched_rows, 0)::BIGINT AS unmatched_rows,
       coalesce(c.published_rows, 0)::BIGINT AS published_rows,
       coalesce(c.published_rows - c.matched_rows, 0)::BIGINT AS extra_rows
FROM (SELECT region, count(*) AS landed_rows FROM trending_rows GROUP BY region) AS l
LEFT JOIN (
    SELECT s.region, count(*) AS cleansed_rows,
           count(*) FILTER (s.category_id IS NULL) AS no_category_rows,
           count(*) FILTER (s.category_id IS NOT NULL AND k.n IS NULL) AS unmatched_rows,
           count(*) FILTER (k.n IS NOT NULL) AS matched_rows,
           coalesce(sum(k.n), 0) AS published_rows
    FROM cleansed_rows AS s LEFT JOIN (SELECT id, count(*) AS n FROM category_rows WHERE id IS NOT NULL GROUP BY id) AS k ON s.category_id = k.id
    GROUP BY s.region
) AS c ON c.region = l.region
