-- uses: reviews_parsed
-- Mentions and reviews per source and polarity with the polarity's share of the source.
WITH g AS (
  SELECT data_source, polarity, count(*) AS mention_count, count(DISTINCT review_id) AS unique_reviews
  FROM reviews_parsed GROUP BY ALL
), t AS (SELECT *, sum(mention_count) OVER (PARTITION BY data_source) AS ts FROM g)
SELECT data_source, polarity, mention_count, unique_reviews,
       CAST((20000 * mention_count + ts) // (2 * ts) AS DOUBLE) / 100 AS percentage
FROM t ORDER BY data_source, mention_count DESC
