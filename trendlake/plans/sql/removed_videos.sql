-- uses: current_rows
SELECT video_id, region, count(*) AS flagged_rows, min(trending_date) AS first_flagged_date
FROM current_rows WHERE video_error_or_removed GROUP BY video_id, region
