-- uses: notice_records
WITH notified AS (SELECT DISTINCT object_key FROM notice_records WHERE object_key IS NOT NULL)
SELECT object_key, 'not_listed' AS issue FROM notified
WHERE object_key NOT IN (SELECT object_key FROM raw_objects)
UNION ALL
SELECT object_key, 'not_notified' AS issue FROM raw_objects
WHERE ((starts_with(object_key, 'trending/raw_statistics/') AND ends_with(object_key, '.csv'))
    OR (starts_with(object_key, 'trending/raw_statistics_reference_data/') AND ends_with(object_key, '.json')))
  AND object_key NOT IN (SELECT object_key FROM notified)
