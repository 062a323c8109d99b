-- uses: resolved_payloads
-- One outcome per payload.
SELECT payload_id, run_ts, branch_id, branch_name, place_id, hit_name, outcome, review_count FROM resolved_payloads
