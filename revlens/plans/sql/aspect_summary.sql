-- uses: reviews_parsed
-- Mentions and reviews per source, aspect and polarity with shares.
WITH g AS (
  SELECT data_source, aspect, polarity, count(*) AS mention_count,
         count(DISTINCT review_id) AS unique_reviews
  FROM reviews_parsed GROUP BY ALL
), t AS (
  SELECT *, sum(mention_count) OVER (PARTITION BY data_source) AS ts, sum(mention_count) OVER () AS ta FROM g
)
SELECT data_source, aspect, polarity, mention_count, unique_reviews,
       CAST((20000 * mention_count + ts) // (2 * ts) AS DOUBLE) / 100 AS percentage_in_source,
       CAST((20000 * mention_count + ta) // (2 * ta) AS DOUBLE) / 100 AS percentage_overall
FROM t ORDER BY mention_count DESC
