-- uses: current_rows
WITH vr AS (SELECT DISTINCT video_id, region FROM current_rows),
     rs AS (SELECT DISTINCT region FROM vr)
SELECT a.region AS region_a, b.region AS region_b,
       (SELECT count(*) FROM vr AS x JOIN vr AS y ON x.video_id = y.video_id WHERE x.region = a.region AND y.region = b.region) AS shared_videos
FROM rs AS a JOIN rs AS b ON a.region < b.region
