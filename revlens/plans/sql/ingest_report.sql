-- uses: staged_union, staged_latest
-- Per source: new review ids in its newest batch.
WITH ids AS (
  SELECT DISTINCT _source AS data_source,
         md5(to_json([data_source, raw_review, author_name, CASE WHEN _source = 'twitter' THEN created_at ELSE time END])) AS review_id
  FROM staged_latest),
fresh AS (SELECT data_source, count(*) AS n FROM ids
          WHERE review_id NOT IN (SELECT review_id FROM review_store WHERE review_id IS NOT NULL) GROUP BY ALL)
SELECT s.data_source, CASE WHEN coalesce(f.n, 0) > 0 THEN 'success' ELSE 'no_new_data' END AS status,
       CAST(coalesce(f.n, 0) AS BIGINT) AS records
FROM (VALUES ('gmaps'), ('twitter'), ('manual')) s(data_source) LEFT JOIN fresh f ON s.data_source = f.data_source
