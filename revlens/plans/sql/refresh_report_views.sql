-- uses: reviews_parsed
-- Row counts of the seven published views.
SELECT * FROM (VALUES
  ('reviews_parsed', true, (SELECT count(*) FROM reviews_parsed)),
  ('aspect_summary', true, (SELECT count(*) FROM (SELECT DISTINCT data_source, aspect, polarity FROM reviews_parsed))),
  ('sentiment_by_source', true, (SELECT count(*) FROM (SELECT DISTINCT data_source, polarity FROM reviews_parsed))),
  ('daily_processing_stats', true, (SELECT count(*) FROM (SELECT DISTINCT
        CAST(CASE WHEN length(processed_at) >= 19 THEN try_strptime(substr(processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE),
        data_source FROM review_store WHERE rating IS NOT NULL AND processed_at IS NOT NULL))),
  ('top_aspects_by_place', true, (SELECT count(*) FROM (SELECT DISTINCT place_name, aspect, polarity FROM reviews_parsed WHERE place_name IS NOT NULL))),
  ('negative_feedback', true, (SELECT count(*) FROM reviews_parsed WHERE polarity = 'سلبي')),
  ('rating_vs_sentiment', true, (SELECT count(*) FROM (SELECT DISTINCT place_name, rating, polarity FROM reviews_parsed WHERE rating IS NOT NULL)))
) AS v(view_name, published, rows)
