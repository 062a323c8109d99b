-- uses: reviews_parsed
-- Negative reviews without an answer at the end of 2025.
WITH m AS (SELECT DISTINCT place_name, review_id FROM reviews_parsed WHERE polarity = 'سلبي' AND place_name IS NOT NULL),
     w AS (SELECT place_name, review_id, min(time) AS t FROM review_store SEMI JOIN m USING (place_name, review_id) GROUP BY ALL),
     o AS (SELECT * FROM w WHERE (t IS NULL OR t <= 1767225600) AND review_id NOT IN (
             SELECT review_id FROM owner_replies WHERE epoch(replied_at) <= 1767225600
             AND regexp_replace(reply_text, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', '', 'g') <> ''))
SELECT place_name, review_id, make_timestamp(t * 1000000) AS written_at, (1767225600 - t) // 86400 AS age_days,
       count(*) OVER (PARTITION BY place_name) AS place_backlog
FROM o
