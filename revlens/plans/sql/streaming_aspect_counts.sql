-- uses: reviews_parsed
-- Mentions and distinct reviews per aspect and polarity over the whole store.
SELECT aspect, polarity, count(*) AS mentions, count(DISTINCT review_id) AS reviews
FROM reviews_parsed GROUP BY ALL
