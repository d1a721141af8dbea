-- Keys the next refresh adds or replaces, with their newest stamp.
SELECT s.claim_submission_id,
       CASE WHEN EXISTS (SELECT 1 FROM current_claims c WHERE c.claim_submission_id = s.claim_submission_id)
            THEN 'updated' ELSE 'new' END AS change,
       max(s._ingested_at) AS new_ingested_at
FROM claim_submissions s
WHERE (SELECT max(_ingested_at) FROM current_claims) IS NULL
   OR s._ingested_at > (SELECT max(_ingested_at) FROM current_claims)
GROUP BY s.claim_submission_id
