-- uses: current_rows, doc_elements
WITH snap AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date DESC) AS rn FROM current_rows)
    WHERE rn = 1 AND category_id IS NOT NULL
),
eng AS (
    SELECT region, category_id,
           CASE WHEN sum(likes + dislikes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE) <> 0
                THEN sum(likes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE)
                     / sum(likes + dislikes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE) END AS like_ratio,
           CASE WHEN sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE) <> 0
                THEN sum(comment_count) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE)
                     / sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE) END AS comment_rate
    FROM current_rows WHERE category_id IS NOT NULL GROUP BY region, category_id
),
share AS (
    SELECT region, category_id, rows / sum(rows) OVER (PARTITION BY region) AS row_share
    FROM (SELECT region, category_id, count(*) AS rows FROM current_rows GROUP BY region, category_id)
),
titles AS (
    SELECT region, id, snippet_title FROM (
        SELECT *, row_number() OVER (PARTITION BY region, id ORDER BY uploaded_at DESC, object_key DESC, pos DESC) AS rn
        FROM doc_elements WHERE region IS NOT NULL AND id IS NOT NULL
    ) WHERE rn = 1
)
SELECT s.region, s.category_id, t.snippet_title, s.videos, s.median_views, e.like_ratio, e.comment_rate, sh.row_share
FROM (SELECT region, category_id, count(*) AS videos, CAST(median(views) AS DOUBLE) AS median_views FROM snap GROUP BY region, category_id) AS s
LEFT JOIN eng AS e ON e.region = s.region AND e.category_id = s.category_id
LEFT JOIN share AS sh ON sh.region = s.region AND sh.category_id = s.category_id
LEFT JOIN titles AS t ON t.region = s.region AND t.id = s.category_id
