-- uses: staged_union, staged_latest
-- Every line of the newest staged batch of each source.
SELECT file_name, data_source, branch_id, branch_name, place_name, place_id, address, phone, overall_rating,
       total_user_ratings, author_name, author_url, rating, raw_review, time, relative_time, language,
       collected_at, author_id, author_username, likes, retweets, replies, created_at, query
FROM staged_latest
