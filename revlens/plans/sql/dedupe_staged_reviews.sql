-- uses: staged_union, staged_typed
-- One staged row per review id: the earliest collected copy, then the smallest branch number.
SELECT review_id, data_source, file_name, raw_review, author_name, collected_at, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS n_copies,
         row_number() OVER (PARTITION BY review_id ORDER BY collected_at NULLS LAST, branch_id NULLS LAST,
                            file_name NULLS FIRST, data_source NULLS FIRST) AS rn
  FROM staged_typed) t
WHERE rn = 1
