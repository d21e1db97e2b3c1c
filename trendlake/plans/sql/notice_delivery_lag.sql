-- uses: notice_records
SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS records,
       max((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS max_lag_seconds,
       avg((epoch_us(received_at) - epoch_us(event_time)) / 1000000.0) AS mean_lag_seconds
FROM notice_records WHERE event_time IS NOT NULL
GROUP BY ALL
