-- uses: resolved_payloads
-- Successful payloads to staged maps review rows.
SELECT payload_id, CAST(pos AS INTEGER) AS review_pos, 'gmaps' AS data_source, branch_id, branch_name,
       coalesce(details.result.name, branch_name, '') AS place_name, place_id,
       trim(regexp_replace(coalesce(details.result.formatted_address, ''), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS address,
       trim(regexp_replace(coalesce(details.result.formatted_phone_number, ''), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS phone,
       CAST(coalesce(details.result.rating, 0) AS DOUBLE) AS overall_rating,
       CAST(coalesce(details.result.user_ratings_total, 0) AS BIGINT) AS total_user_ratings,
       trim(regexp_replace(coalesce(r.author_name, ''), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS author_name,
       coalesce(r.author_url, '') AS author_url,
       CAST(coalesce(r.rating, 0) AS BIGINT) AS rating,
       trim(regexp_replace(coalesce(r.text, ''), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS raw_review,
       r.time AS time,
       trim(regexp_replace(coalesce(r.relative_time_description, ''), '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS relative_time,
       coalesce(r.language, 'ar') AS language,
       strftime(run_ts, '%Y-%m-%d %H:%M:%S.%g') AS collected_at
FROM (SELECT *, unnest(details.result.reviews[1:5]) AS r, unnest(range(1, len(details.result.reviews[1:5]) + 1)) AS pos
      FROM resolved_payloads WHERE outcome = 'success') t
