-- Newest place details per branch.
SELECT branch_id, search.results[1].place_id AS place_id, details.result.name AS place_name,
       trim(regexp_replace(details.result.formatted_address, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS address,
       details.result.formatted_phone_number AS phone, CAST(details.result.rating AS DOUBLE) AS overall_rating,
       CAST(details.result.user_ratings_total AS BIGINT) AS user_ratings_total, run_ts AT TIME ZONE 'UTC' AS as_of
FROM (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY run_ts DESC, payload_id DESC) AS rn
      FROM place_payloads WHERE error IS NULL AND details.result IS NOT NULL) t
WHERE rn = 1
