-- uses: reviews_parsed
-- Positive, negative and neutral mention counts per aspect.
SELECT aspect,
       count(*) FILTER (WHERE polarity = 'إيجابي') AS positive,
       count(*) FILTER (WHERE polarity = 'سلبي') AS negative,
       count(*) FILTER (WHERE polarity = 'محايد') AS neutral
FROM reviews_parsed GROUP BY ALL
