-- uses: reviews_parsed_with_branch
-- Mention polarity per branch city.
WITH g AS (
  SELECT b.city, m.polarity, count(*) AS mentions, count(DISTINCT m.review_id) AS reviews
  FROM reviews_parsed_with_branch m JOIN branches b ON m.branch_id = b.branch_id
  GROUP BY ALL
), t AS (SELECT *, sum(mentions) OVER (PARTITION BY city) AS tc FROM g)
SELECT city, polarity, mentions, reviews, CAST((20000 * mentions + tc) // (2 * tc) AS DOUBLE) / 100 AS share_pct FROM t
