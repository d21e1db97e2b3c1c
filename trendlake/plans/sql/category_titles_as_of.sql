-- uses: current_rows, doc_elements
SELECT r.video_id, r.trending_date, r.region, r.category_id, t.snippet_title, t.uploaded_at
FROM current_rows AS r
LEFT JOIN (
    SELECT k.region, k.trending_date, k.category_id, e.snippet_title, e.uploaded_at,
           row_number() OVER (
               PARTITION BY k.region, k.trending_date, k.category_id
               ORDER BY e.uploaded_at DESC, e.object_key DESC, e.pos DESC) AS rn
    FROM (SELECT DISTINCT region, trending_date, category_id FROM current_rows) AS k
    JOIN doc_elements AS e
      ON e.region = k.region AND e.id = k.category_id AND CAST(timezone('UTC', e.uploaded_at) AS DATE) <= k.trending_date
) AS t ON t.rn = 1 AND t.region = r.region AND t.trending_date = r.trending_date AND t.category_id = r.category_id
