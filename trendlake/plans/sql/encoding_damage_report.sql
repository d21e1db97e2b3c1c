SELECT region, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(contains(title, '�'), false) OR coalesce(contains(channel_title, '�'), false)
                           OR coalesce(contains(tags, '�'), false) OR coalesce(contains(description, '�'), false)) AS damaged_rows,
       damaged_rows / count(*) AS share
FROM trending_rows GROUP BY region
