-- uses: reviews_parsed
-- Mentions per place, star rating and polarity with the group's mean rating.
SELECT place_name, rating, polarity, count(*) AS count, round(avg(rating), 2) AS avg_numeric_rating
FROM reviews_parsed WHERE rating IS NOT NULL
GROUP BY ALL ORDER BY place_name, rating DESC
