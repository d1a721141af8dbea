-- Every staged row numbered oldest first within its key, with the key's row count.
SELECT claim_submission_id, claim_type, provider_npi, member_id, policy_number, date_of_service, date_submitted, total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code, network_status, source_system, _ingested_at, _fetched_at,
       CAST(row_number() OVER (PARTITION BY claim_submission_id ORDER BY _ingested_at ASC NULLS FIRST, _fetched_at ASC NULLS FIRST, claim_type ASC NULLS FIRST, provider_npi ASC NULLS FIRST, member_id ASC NULLS FIRST, policy_number ASC NULLS FIRST, date_of_service ASC NULLS FIRST, date_submitted ASC NULLS FIRST, total_billed_amount_usd ASC NULLS FIRST, diagnosis_codes ASC NULLS FIRST, procedure_codes ASC NULLS FIRST, place_of_service_code ASC NULLS FIRST, network_status ASC NULLS FIRST, source_system ASC NULLS FIRST) AS INTEGER) AS version,
       CAST(count(*) OVER (PARTITION BY claim_submission_id) AS INTEGER) AS n_versions
FROM claim_submissions
