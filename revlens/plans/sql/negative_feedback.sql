-- uses: reviews_parsed
-- Every negative mention, newest processed first.
SELECT review_id, data_source, place_name, raw_review, aspect, rating, processed_at
FROM reviews_parsed WHERE polarity = 'سلبي'
ORDER BY processed_at DESC NULLS LAST
