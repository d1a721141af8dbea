-- Staged network statuses outside the declared valid list.
SELECT network_status, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT claim_submission_id) AS BIGINT) AS n_keys
FROM claim_submissions
WHERE network_status NOT IN ('IN_NETWORK', 'OUT_OF_NETWORK', 'UNKNOWN')
GROUP BY network_status
