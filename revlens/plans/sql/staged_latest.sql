-- uses: staged_union
-- Rows of the newest staged batch of each source.
SELECT * EXCLUDE (stamp, newest) FROM (
  SELECT *, max(stamp) OVER (PARTITION BY _source) AS newest FROM (
    SELECT *, nullif(regexp_extract(file_name, '^.*([0-9]{8}_[0-9]{6})', 1), '') AS stamp FROM staged_union) s) t
WHERE stamp = newest
