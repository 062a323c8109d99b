-- The mention fact table: one row per usable aspect object of each stored review.
SELECT * FROM (
  SELECT r.review_id, r.data_source, r.place_name, r.raw_review, r.normalized_text, r.rating,
         CASE WHEN length(r.processed_at) >= 19
              THEN try_strptime(substr(r.processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS processed_at,
         CASE WHEN json_type(u.e, '$.aspect') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(u.e, '$.aspect') END AS aspect,
         CASE WHEN json_type(u.e, '$.polarity') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN json_extract_string(u.e, '$.polarity') END AS polarity
  FROM review_store r,
       unnest(CASE WHEN json_valid(r.absa_result_json) AND json_type(r.absa_result_json) = 'ARRAY'
                   THEN json_extract(r.absa_result_json, '$[*]') END) AS u(e)
) m
WHERE m.aspect IS NOT NULL AND m.aspect NOT IN ('System', 'Error')
