-- uses: cleansed_rows, unique_categories
SELECT s.region, c.snippet_title, count(*) AS rows, count(DISTINCT s.video_id) AS videos,
       CAST(sum(s.views) AS BIGINT) AS views, CAST(sum(s.likes) AS BIGINT) AS likes,
       CAST(sum(s.dislikes) AS BIGINT) AS dislikes, CAST(sum(s.comment_count) AS BIGINT) AS comment_count
FROM cleansed_rows AS s JOIN unique_categories AS c ON s.category_id = c.id
GROUP BY s.region, c.snippet_title
