-- uses: staged_union
-- Every staged batch file per source with its stamp, lines and newest flag.
WITH f AS (
  SELECT _source AS data_source, file_name, count(*) AS line_count,
         nullif(regexp_extract(file_name, '^.*([0-9]{8}_[0-9]{6})', 1), '') AS stamp
  FROM staged_union GROUP BY ALL)
SELECT data_source, file_name, stamp, try_strptime(stamp, '%Y%m%d_%H%M%S') AS batch_time, line_count,
       coalesce(stamp = max(stamp) OVER (PARTITION BY data_source), false) AS is_latest
FROM f
