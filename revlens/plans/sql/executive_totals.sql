-- uses: reviews_parsed
-- Headline totals: distinct reviews, mentions, positive and negative mentions.
SELECT (SELECT count(DISTINCT review_id) FROM review_store) AS reviews,
       CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(*) FILTER (WHERE polarity = 'إيجابي') AS BIGINT) AS positive_mentions,
       CAST(count(*) FILTER (WHERE polarity = 'سلبي') AS BIGINT) AS negative_mentions
FROM reviews_parsed
