-- Spells of equal public rating per branch.
WITH r AS (SELECT branch_id, run_ts, payload_id, CAST(details.result.rating AS DOUBLE) AS rating,
                  details.result.user_ratings_total AS total
           FROM place_payloads WHERE error IS NULL AND details.result.rating IS NOT NULL),
     b AS (SELECT *, lag(rating) OVER w IS DISTINCT FROM rating AS begins FROM r
           WINDOW w AS (PARTITION BY branch_id ORDER BY run_ts, payload_id)),
     n AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY branch_id ORDER BY run_ts, payload_id) AS spell_no FROM b),
     s AS (SELECT branch_id, spell_no, any_value(rating) AS rating, min(run_ts) AS valid_from,
                  list(total ORDER BY run_ts DESC, payload_id DESC)[1] AS total FROM n GROUP BY ALL)
SELECT branch_id, CAST(spell_no AS INT) AS spell_no, rating, valid_from AT TIME ZONE 'UTC' AS valid_from,
       lead(valid_from) OVER w AT TIME ZONE 'UTC' AS valid_to, rating - lag(rating) OVER w AS rating_change, total
FROM s WINDOW w AS (PARTITION BY branch_id ORDER BY spell_no)
