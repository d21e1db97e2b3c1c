-- Titles of one region's trending rows with their category titles: raw
-- statistics joined to the converted categories on category_id = id.
SELECT a.title, a.category_id, b.snippet_title
FROM {statistics} AS a
INNER JOIN {categories} AS b ON a.category_id = b.id
WHERE a.region = :region
