-- The first five reviews of each payload in payload order.
SELECT payload_id, CAST(pos AS INTEGER) AS review_pos, r.author_name, r.rating, r.text, r.time FROM (
  SELECT payload_id, unnest(details.result.reviews[1:5]) AS r,
         unnest(range(1, len(details.result.reviews[1:5]) + 1)) AS pos
  FROM place_payloads WHERE len(details.result.reviews) > 0) t
