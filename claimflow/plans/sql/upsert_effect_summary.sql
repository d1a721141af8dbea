-- What one delete-then-insert load does to the staging table.
WITH deleted AS (
  SELECT count(*) AS n FROM claim_submissions s
  WHERE EXISTS (SELECT 1 FROM normalised_batch b WHERE b.claim_submission_id = s.claim_submission_id)
), after AS (
  SELECT claim_submission_id FROM claim_submissions s
  WHERE NOT EXISTS (SELECT 1 FROM normalised_batch b WHERE b.claim_submission_id = s.claim_submission_id)
  UNION ALL SELECT claim_submission_id FROM normalised_batch
)
SELECT CAST((SELECT count(*) FROM claim_submissions) AS BIGINT) AS rows_before,
       CAST((SELECT count(*) FROM normalised_batch) AS BIGINT) AS rows_loaded,
       CAST((SELECT n FROM deleted) AS BIGINT) AS rows_deleted,
       CAST((SELECT count(*) FROM claim_submissions) - (SELECT n FROM deleted) + (SELECT count(*) FROM normalised_batch) AS BIGINT) AS rows_after,
       CAST((SELECT count(DISTINCT claim_submission_id) FROM after) AS BIGINT) AS keys_after,
       CAST((SELECT count(DISTINCT claim_submission_id) FROM normalised_batch b
             WHERE NOT EXISTS (SELECT 1 FROM claim_submissions s WHERE s.claim_submission_id = b.claim_submission_id)) AS BIGINT) AS new_keys
