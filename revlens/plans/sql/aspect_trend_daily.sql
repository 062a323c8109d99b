-- uses: reviews_parsed
-- Mentions per processing day, aspect and polarity.
SELECT CAST(processed_at AS DATE) AS processing_date, aspect, polarity, count(*) AS mentions,
       count(DISTINCT review_id) AS reviews
FROM reviews_parsed WHERE processed_at IS NOT NULL GROUP BY ALL
