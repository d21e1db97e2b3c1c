-- uses: current_rows
SELECT region, CAST(isodow(CAST(p AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS weekday,
       CAST(hour(p AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS videos
FROM (SELECT video_id, region, min(publish_time) AS p FROM current_rows WHERE publish_time IS NOT NULL GROUP BY video_id, region)
GROUP BY ALL
