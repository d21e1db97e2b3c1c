SELECT source_file, lower(regexp_extract(source_file, '^([A-Za-z]{2})videos', 1)) AS region, count(*) AS rows
FROM trending_rows GROUP BY source_file
