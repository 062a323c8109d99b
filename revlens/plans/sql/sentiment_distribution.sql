-- uses: reviews_parsed
-- Count and share of all mentions per polarity.
WITH g AS (SELECT polarity, count(*) AS mentions FROM reviews_parsed GROUP BY ALL),
     t AS (SELECT *, sum(mentions) OVER () AS ta FROM g)
SELECT polarity, mentions, CAST((20000 * mentions + ta) // (2 * ta) AS DOUBLE) / 100 AS share_pct FROM t
