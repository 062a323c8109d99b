-- The branch of each hand-typed place name, spaces and dashes aside.
WITH n AS (SELECT DISTINCT place_name FROM (SELECT place_name FROM survey_reviews_raw UNION ALL
                SELECT place_name FROM review_store WHERE branch_id IS NULL) WHERE place_name IS NOT NULL),
     k AS (SELECT *, regexp_replace(place_name, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}\x{2010}-\x{2015}-]+', '', 'g') AS k FROM n),
     b AS (SELECT *, regexp_replace(name, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}\x{2010}-\x{2015}-]+', '', 'g') AS k FROM branches)
SELECT k.place_name, CASE count(b.branch_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
       count(b.branch_id) AS candidates, CASE WHEN count(b.branch_id) = 1 THEN min(b.branch_id) END AS branch_id,
       CASE WHEN count(b.branch_id) = 1 THEN min(b.city) END AS city
FROM k LEFT JOIN b ON k.k = b.k AND k.k <> '' GROUP BY k.place_name
