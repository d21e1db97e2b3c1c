-- uses: current_rows
SELECT region, category_id, count(*) AS rows,
       CASE WHEN sum(likes + dislikes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE) <> 0
            THEN sum(likes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE)
                 / sum(likes + dislikes) FILTER (WHERE likes IS NOT NULL AND dislikes IS NOT NULL AND ratings_disabled IS NOT TRUE) END AS like_ratio,
       CASE WHEN sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE) <> 0
            THEN sum(comment_count) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE)
                 / sum(views) FILTER (WHERE comment_count IS NOT NULL AND views IS NOT NULL AND comment_count >= 0 AND comments_disabled IS NOT TRUE) END AS comment_rate
FROM current_rows WHERE category_id IS NOT NULL
GROUP BY region, category_id
