-- uses: reviews_parsed
-- Month-over-month positive and negative shares per place.
WITH m AS (
  SELECT place_name, CAST(date_trunc('month', processed_at) AS DATE) AS month, count(*) AS mentions,
         count(*) FILTER (WHERE polarity = 'إيجابي') AS pos, count(*) FILTER (WHERE polarity = 'سلبي') AS neg
  FROM reviews_parsed WHERE place_name IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
), s AS (
  SELECT place_name, month, mentions,
         CAST((20000 * pos + mentions) // (2 * mentions) AS DOUBLE) / 100 AS positive_pct,
         CAST((20000 * neg + mentions) // (2 * mentions) AS DOUBLE) / 100 AS negative_pct
  FROM m)
SELECT *, round(positive_pct - lag(positive_pct) OVER w, 2) AS positive_change,
          round(negative_pct - lag(negative_pct) OVER w, 2) AS negative_change
FROM s WINDOW w AS (PARTITION BY place_name ORDER BY month)
