-- uses: staged_union
-- Staged rows with numbers read from the texts, plus ids.
SELECT file_name, data_source,
  CASE WHEN regexp_full_match(regexp_replace(branch_id, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(branch_id, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS branch_id,
  branch_name, place_name, place_id, address, phone,
  CASE WHEN regexp_full_match(regexp_replace(overall_rating, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(overall_rating, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS DOUBLE) END AS overall_rating,
  CASE WHEN regexp_full_match(regexp_replace(total_user_ratings, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(total_user_ratings, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS total_user_ratings,
  author_name, author_url,
  CASE WHEN regexp_full_match(regexp_replace(rating, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(rating, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS rating,
  raw_review,
  CASE WHEN regexp_full_match(regexp_replace(time, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(time, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS time,
  relative_time, language, collected_at, author_id, author_username,
  CASE WHEN regexp_full_match(regexp_replace(likes, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(likes, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS likes,
  CASE WHEN regexp_full_match(regexp_replace(retweets, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(retweets, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS retweets,
  CASE WHEN regexp_full_match(regexp_replace(replies, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(regexp_replace(replies, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '^[0-9]+') AS BIGINT) END AS replies,
  created_at, query, _source,
  md5(to_json([data_source, raw_review, author_name, CASE WHEN _source = 'twitter' THEN created_at ELSE time END])) AS review_id,
  branch_id AS branch_text, overall_rating AS overall_rating_text, total_user_ratings AS total_user_ratings_text,
  rating AS rating_text, time AS time_text, likes AS likes_text, retweets AS retweets_text, replies AS replies_text
FROM staged_union
