-- uses: reviews_parsed
-- Per place: mean rating over store rows, mentions, positive ratio and sentiment score.
WITH r AS (SELECT place_name, avg(rating) AS avg_rating FROM review_store WHERE place_name IS NOT NULL GROUP BY ALL),
     m AS (SELECT place_name, count(*) AS mentions,
                  count(*) FILTER (WHERE polarity = 'إيجابي') AS pos,
                  count(*) FILTER (WHERE polarity = 'سلبي') AS neg
           FROM reviews_parsed WHERE place_name IS NOT NULL GROUP BY ALL)
SELECT r.place_name, r.avg_rating, coalesce(m.mentions, 0) AS mentions,
       CASE WHEN m.mentions > 0 THEN CAST(m.pos AS DOUBLE) / m.mentions END AS positive_ratio,
       CASE WHEN m.mentions > 0 THEN CAST(m.pos - m.neg AS DOUBLE) / m.mentions END AS sentiment_score
FROM r LEFT JOIN m ON r.place_name = m.place_name
