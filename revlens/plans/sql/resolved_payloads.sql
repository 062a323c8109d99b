-- Each payload with its branch name, first hit and outcome.
SELECT p.payload_id, p.run_ts AT TIME ZONE 'UTC' AS run_ts, p.branch_id, b.name AS branch_name,
       p.search.results[1].place_id AS place_id, p.search.results[1].name AS hit_name,
       CASE WHEN p.error IS NOT NULL THEN 'error'
            WHEN p.search IS NULL OR p.search.results IS NULL OR len(p.search.results) = 0 THEN 'no_hit'
            WHEN p.details IS NULL OR p.details.result IS NULL THEN 'no_result'
            WHEN p.details.result.reviews IS NULL OR len(p.details.result.reviews) = 0 THEN 'no_reviews'
            ELSE 'success' END AS outcome,
       CAST(coalesce(len(p.details.result.reviews), 0) AS INTEGER) AS review_count,
       p.details, p.search
FROM place_payloads p LEFT JOIN branches b ON p.branch_id = b.branch_id
