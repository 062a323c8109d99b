-- uses: staged_union, staged_typed
-- Staged review ids not yet in the store.
SELECT review_id, min(data_source) AS data_source, min(collected_at) AS first_collected_at, count(*) AS n_copies
FROM staged_typed
WHERE review_id NOT IN (SELECT review_id FROM review_store WHERE review_id IS NOT NULL)
GROUP BY review_id
