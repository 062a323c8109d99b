-- Distinct non-NULL stored review ids.
SELECT DISTINCT review_id FROM review_store WHERE review_id IS NOT NULL
