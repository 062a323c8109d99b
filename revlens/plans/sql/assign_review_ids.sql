-- uses: staged_union
-- Deterministic review id per staged row.
SELECT data_source, file_name, collected_at,
       md5(to_json([data_source, raw_review, author_name, CASE WHEN _source = 'twitter' THEN created_at ELSE time END])) AS review_id
FROM staged_union
