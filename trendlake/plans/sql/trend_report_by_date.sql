-- uses: current_rows
SELECT region, trending_date, count(*) AS rows, count(DISTINCT video_id) AS videos,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(comment_count) AS BIGINT) AS comment_count
FROM current_rows GROUP BY region, trending_date
