-- Current versions as of the midpoint of the staging table's stamp range.
WITH cutoff AS (
  SELECT make_timestamp((epoch_us(min(_ingested_at)) + epoch_us(max(_ingested_at))) // 2) AS t FROM claim_submissions
)
SELECT claim_submission_id, claim_type, provider_npi, member_id, policy_number, date_of_service, date_submitted, total_billed_amount_usd, diagnosis_codes, procedure_codes, place_of_service_code, network_status, source_system, _ingested_at, _fetched_at, CAST(1 AS INTEGER) AS rn
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_submission_id ORDER BY _ingested_at DESC NULLS LAST, _fetched_at DESC NULLS LAST, claim_type DESC NULLS LAST, provider_npi DESC NULLS LAST, member_id DESC NULLS LAST, policy_number DESC NULLS LAST, date_of_service DESC NULLS LAST, date_submitted DESC NULLS LAST, total_billed_amount_usd DESC NULLS LAST, diagnosis_codes DESC NULLS LAST, procedure_codes DESC NULLS LAST, place_of_service_code DESC NULLS LAST, network_status DESC NULLS LAST, source_system DESC NULLS LAST) AS r
  FROM claim_submissions WHERE _ingested_at <= (SELECT t FROM cutoff)
) WHERE r = 1
