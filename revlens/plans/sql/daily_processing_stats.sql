-- Reviews processed per processing day and source over rated, stamped store rows.
SELECT CAST(CASE WHEN length(processed_at) >= 19
            THEN try_strptime(substr(processed_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS DATE) AS processing_date,
       data_source, count(*) AS reviews_processed, count(DISTINCT place_name) AS unique_places,
       avg(rating) AS avg_rating
FROM review_store
WHERE rating IS NOT NULL AND processed_at IS NOT NULL
GROUP BY ALL ORDER BY processing_date DESC
