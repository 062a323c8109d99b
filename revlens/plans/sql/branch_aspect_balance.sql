-- uses: reviews_parsed
-- Positive against negative mentions per place and aspect.
SELECT place_name, aspect,
       count(*) FILTER (WHERE polarity = 'إيجابي') AS positive,
       count(*) FILTER (WHERE polarity = 'سلبي') AS negative,
       count(*) FILTER (WHERE polarity = 'إيجابي') - count(*) FILTER (WHERE polarity = 'سلبي') AS net
FROM reviews_parsed WHERE place_name IS NOT NULL GROUP BY ALL
