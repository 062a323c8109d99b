-- Groups of review ids tied by an identical cleaned long text or a shared author URL (connected components).
WITH RECURSIVE edges AS (
  SELECT DISTINCT review_id AS id, 't:' || trim(regexp_replace(raw_review, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ') AS key
  FROM review_store
  WHERE review_id IS NOT NULL AND length(trim(regexp_replace(raw_review, '[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g'), ' ')) >= 30
  UNION
  SELECT DISTINCT review_id AS id, 'u:' || author_url AS key
  FROM review_store WHERE review_id IS NOT NULL AND author_url IS NOT NULL AND author_url <> ''
), links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM edges a JOIN edges b ON a.key = b.key
), reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS review_id, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) > 1
