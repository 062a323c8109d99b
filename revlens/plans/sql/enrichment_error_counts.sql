-- Stored rows whose enrichment failed, by source and code, with the share of the source.
WITH f AS (
  SELECT data_source,
         CASE WHEN json_valid(absa_result_json) AND json_type(absa_result_json) = 'ARRAY'
                   AND json_type(absa_result_json, '$[0].aspect') = 'VARCHAR'
                   AND json_extract_string(absa_result_json, '$[0].aspect') = 'System'
              THEN true ELSE false END AS fail,
         absa_result_json AS j
  FROM review_store
), g AS (
  SELECT data_source, fail,
         CASE WHEN fail AND json_type(j, '$[0].polarity') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(j, '$[0].polarity') END AS code,
         count(*) AS reviews
  FROM f GROUP BY ALL
), t AS (SELECT *, sum(reviews) OVER (PARTITION BY data_source) AS ts FROM g)
SELECT data_source, code, reviews, CAST((20000 * reviews + ts) // (2 * ts) AS DOUBLE) / 100 AS share_pct
FROM t WHERE fail
