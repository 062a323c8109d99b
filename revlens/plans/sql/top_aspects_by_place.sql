-- uses: reviews_parsed
-- Mentions and reviews per place, aspect and polarity; every group kept.
SELECT place_name, aspect, polarity, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews
FROM reviews_parsed WHERE place_name IS NOT NULL
GROUP BY ALL ORDER BY place_name, mention_count DESC
