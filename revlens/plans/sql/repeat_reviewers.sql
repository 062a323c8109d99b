-- uses: reviews_parsed_with_author
-- Reviewers (profile URL or account) with two or more distinct reviews.
WITH r AS (
  SELECT coalesce(nullif(author_url, ''), CASE WHEN author_id IS NOT NULL AND author_id <> '' THEN 'account:' || author_id END) AS reviewer,
         review_id, place_name, author_name
  FROM review_store WHERE review_id IS NOT NULL
), per AS (
  SELECT reviewer, min(author_name) AS author_name, count(DISTINCT review_id) AS reviews, count(DISTINCT place_name) AS places
  FROM r WHERE reviewer IS NOT NULL GROUP BY reviewer HAVING count(DISTINCT review_id) >= 2
), m AS (
  SELECT coalesce(nullif(author_url, ''), CASE WHEN author_id IS NOT NULL AND author_id <> '' THEN 'account:' || author_id END) AS reviewer,
         count(*) FILTER (WHERE polarity = 'إيجابي') AS pos, count(*) FILTER (WHERE polarity = 'سلبي') AS neg
  FROM reviews_parsed_with_author GROUP BY 1
)
SELECT per.reviewer, per.author_name, per.reviews, per.places, coalesce(m.pos, 0) AS positive_mentions,
       coalesce(m.neg, 0) AS negative_mentions, coalesce(m.pos, 0) - coalesce(m.neg, 0) AS net
FROM per LEFT JOIN m ON per.reviewer = m.reviewer
