-- Distinct reviews per UTC day and source.
SELECT period_start, data_source, count(DISTINCT review_id) AS reviews FROM (
  SELECT review_id, data_source,
         date_trunc('day', CASE WHEN length(processed_at) >= 19
              THEN try_strptime(substr(processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END) AS period_start
  FROM review_store) v
WHERE period_start IS NOT NULL GROUP BY ALL
