-- Review ids stored more than once, with copies and distinct versions.
WITH v AS (SELECT review_id, count(*) AS n FROM (SELECT DISTINCT * FROM review_store) d
           WHERE review_id IS NOT NULL GROUP BY ALL)
SELECT s.review_id, count(*) AS copies, any_value(v.n) AS distinct_versions,
       min(s.processed_at) AS first_processed_at, max(s.processed_at) AS last_processed_at
FROM review_store s JOIN v ON s.review_id = v.review_id
GROUP BY s.review_id HAVING count(*) > 1
