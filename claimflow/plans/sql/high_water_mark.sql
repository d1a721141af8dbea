-- The newest ingestion time in the current-claims table.
SELECT max(_ingested_at) AS mark FROM current_claims
