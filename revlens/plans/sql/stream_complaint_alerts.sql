-- uses: reviews_parsed
-- Places and days of writing with three or more negative reviews.
WITH m AS (SELECT DISTINCT place_name, review_id FROM reviews_parsed WHERE polarity = 'سلبي' AND place_name IS NOT NULL)
SELECT place_name, CAST(make_timestamp(time * 1000000) AS DATE) AS day, count(DISTINCT review_id) AS complaints
FROM review_store SEMI JOIN m USING (place_name, review_id) WHERE time IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT review_id) >= 3
