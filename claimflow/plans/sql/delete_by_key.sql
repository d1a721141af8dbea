-- Staged rows whose claim id the batch does not carry.
SELECT claim_submission_id, claim_type, provider_npi, member_id, policy_number, date_of_service, date_submitted, total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code, network_status, source_system, _ingested_at, _fetched_at FROM claim_submissions s
WHERE NOT EXISTS (SELECT 1 FROM normalised_batch b WHERE b.claim_submission_id = s.claim_submission_id)
