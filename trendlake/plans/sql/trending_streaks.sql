-- uses: current_rows
SELECT video_id, region, CAST(max(len) AS INTEGER) AS longest_streak,
       arg_min(start, [-len, epoch(start)]) AS streak_start, CAST(count(*) AS INTEGER) AS runs
FROM (
    SELECT video_id, region, grp, count(*) AS len, min(trending_date) AS start
    FROM (
        SELECT video_id, region, trending_date,
               trending_date - CAST(row_number() OVER (PARTITION BY video_id, region ORDER BY trending_date) AS INTEGER) AS grp
        FROM (SELECT DISTINCT video_id, region, trending_date FROM current_rows)
    )
    GROUP BY video_id, region, grp
)
GROUP BY video_id, region
