-- uses: reviews_parsed
-- Polarity counts and shares per place.
WITH g AS (SELECT place_name, polarity, count(*) AS mentions FROM reviews_parsed
           WHERE place_name IS NOT NULL GROUP BY ALL),
     t AS (SELECT *, sum(mentions) OVER (PARTITION BY place_name) AS tp FROM g)
SELECT place_name, polarity, mentions, CAST((20000 * mentions + tp) // (2 * tp) AS DOUBLE) / 100 AS share_pct FROM t
