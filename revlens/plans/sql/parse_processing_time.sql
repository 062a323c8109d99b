-- Processing timestamp and date from the stored processed_at text.
SELECT review_id, processed_at,
       CASE WHEN length(processed_at) >= 19
            THEN try_strptime(substr(processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS processed_ts,
       CAST(CASE WHEN length(processed_at) >= 19
            THEN try_strptime(substr(processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS processing_date
FROM review_store
