-- uses: reviews_parsed
-- Trailing seven-day sentiment per place for each day with mentions.
WITH d AS (
  SELECT place_name, CAST(processed_at AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE polarity = 'إيجابي') AS pos,
         count(*) FILTER (WHERE polarity = 'سلبي') AS neg
  FROM reviews_parsed WHERE place_name IS NOT NULL AND processed_at IS NOT NULL GROUP BY ALL
), w AS (
  SELECT place_name, day,
         CAST(sum(n) OVER win AS BIGINT) AS mentions_7d,
         CAST(sum(pos) OVER win AS BIGINT) AS positive_7d,
         CAST(sum(neg) OVER win AS BIGINT) AS negative_7d
  FROM d WINDOW win AS (PARTITION BY place_name ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
)
SELECT *, CAST(positive_7d - negative_7d AS DOUBLE) / mentions_7d AS score_7d FROM w
