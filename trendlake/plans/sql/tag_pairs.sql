-- uses: video_tags
SELECT p.tag_a, p.tag_b, p.videos, p.videos * (SELECT count(DISTINCT video_id) FROM video_tags)::DOUBLE / (a.n::DOUBLE * b.n) AS lift
FROM (
    SELECT x.tag AS tag_a, y.tag AS tag_b, count(*) AS videos
    FROM video_tags AS x JOIN video_tags AS y ON x.video_id = y.video_id AND x.tag < y.tag
    GROUP BY ALL HAVING count(*) > 1
) AS p
JOIN (SELECT tag, count(*) AS n FROM video_tags GROUP BY tag) AS a ON a.tag = p.tag_a
JOIN (SELECT tag, count(*) AS n FROM video_tags GROUP BY tag) AS b ON b.tag = p.tag_b
