SELECT region, lag_days, count(*) AS rows, count(DISTINCT source_file) AS files
FROM (
    SELECT region, source_file,
           CAST(CAST(landed_at AT TIME ZONE 'UTC' AS DATE)
                - CASE WHEN regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(trending_date AS DATE) END AS INTEGER) AS lag_days
    FROM trending_rows
)
WHERE lag_days >= 2
GROUP BY region, lag_days
