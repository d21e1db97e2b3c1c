SELECT object_key, size_bytes FROM raw_objects
WHERE starts_with(object_key, 'trending/raw_statistics_reference_data/') AND ends_with(object_key, '.json')
