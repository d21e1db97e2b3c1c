-- uses: current_rows
SELECT channel_title, count(*) AS rows, count(DISTINCT video_id) AS videos,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(dislikes) AS BIGINT) AS dislikes, CAST(sum(comment_count) AS BIGINT) AS comment_count
FROM current_rows WHERE channel_title IS NOT NULL GROUP BY channel_title
