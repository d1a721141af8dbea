-- The batch in staging column order.
SELECT claim_submission_id, claim_type, provider_npi, member_id, policy_number, date_of_service, date_submitted, total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code, network_status, source_system, _ingested_at, _fetched_at FROM normalised_batch
