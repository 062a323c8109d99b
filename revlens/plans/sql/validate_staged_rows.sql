-- uses: staged_union, staged_typed
-- Staged rows quarantined with the first failing reason.
SELECT data_source, file_name, collected_at, raw_review, reason FROM (
  SELECT *, CASE
    WHEN raw_review IS NULL OR regexp_replace(raw_review, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') = '' THEN 'empty_text'
    WHEN (_source = 'gmaps' AND ((branch_text IS NOT NULL AND regexp_replace(branch_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND branch_id IS NULL)
                              OR (overall_rating_text IS NOT NULL AND regexp_replace(overall_rating_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND overall_rating IS NULL)
                              OR (total_user_ratings_text IS NOT NULL AND regexp_replace(total_user_ratings_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND total_user_ratings IS NULL)
                              OR (rating_text IS NOT NULL AND regexp_replace(rating_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND rating IS NULL)
                              OR (time_text IS NOT NULL AND regexp_replace(time_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND time IS NULL)))
      OR (_source = 'twitter' AND ((likes_text IS NOT NULL AND regexp_replace(likes_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND likes IS NULL)
                              OR (retweets_text IS NOT NULL AND regexp_replace(retweets_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND retweets IS NULL)
                              OR (replies_text IS NOT NULL AND regexp_replace(replies_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND replies IS NULL)))
      OR (_source = 'manual' AND ((rating_text IS NOT NULL AND regexp_replace(rating_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND rating IS NULL)
                              OR (time_text IS NOT NULL AND regexp_replace(time_text, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g') <> '' AND time IS NULL)))
    THEN 'bad_number' END AS reason
  FROM staged_typed) t
WHERE reason IS NOT NULL
