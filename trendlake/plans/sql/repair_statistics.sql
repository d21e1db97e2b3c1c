-- uses: repairable_rows
SELECT r.source_file, r.landed_at, r.region, r.trending_date, r.video_id,
       coalesce(r.category_id, u.category_id) AS category_id,
       coalesce(r.views, r.grouped_views) AS views,
       coalesce(r.likes, r.grouped_likes) AS likes,
       coalesce(r.dislikes, r.grouped_dislikes) AS dislikes,
       coalesce(r.comment_count, r.grouped_comment_count) AS comment_count,
       list_filter([
           CASE WHEN r.category_id IS NULL AND u.category_id IS NOT NULL THEN 'category_id' END,
           CASE WHEN r.grouped_comment_count IS NOT NULL THEN 'comment_count' END,
           CASE WHEN r.grouped_dislikes IS NOT NULL THEN 'dislikes' END,
           CASE WHEN r.grouped_likes IS NOT NULL THEN 'likes' END,
           CASE WHEN r.from_thumbnail THEN 'video_id' END,
           CASE WHEN r.grouped_views IS NOT NULL THEN 'views' END], lambda x: x IS NOT NULL) AS repairs
FROM repairable_rows AS r
LEFT JOIN (
    SELECT video_id, category_id, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, category_id) AS rn
    FROM repairable_rows
    WHERE video_id IS NOT NULL AND category_id IS NOT NULL
    GROUP BY video_id, category_id
) AS u ON u.rn = 1 AND u.video_id = r.video_id
WHERE len(repairs) > 0
