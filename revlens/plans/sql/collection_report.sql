-- uses: resolved_payloads
-- Per run date: reviews collected and branch outcomes.
SELECT CAST(run_ts AS DATE) AS run_date,
       CAST(sum(CASE WHEN outcome = 'success' THEN least(review_count, 5) ELSE 0 END) AS BIGINT) AS reviews_collected,
       count(*) FILTER (WHERE outcome = 'success') AS branches_successful,
       count(*) FILTER (WHERE outcome IN ('error', 'no_hit', 'no_result')) AS branches_failed,
       count(*) AS branches_total,
       coalesce(list(branch_name ORDER BY branch_id, payload_id) FILTER (WHERE outcome IN ('error', 'no_hit', 'no_result')),
                CAST([] AS VARCHAR[])) AS failed_branches
FROM resolved_payloads GROUP BY ALL
