-- One row per code piece of every current claim.
SELECT claim_submission_id, 'diagnosis' AS kind, CAST(generate_subscripts(string_split(diagnosis_codes, '|'), 1) AS INTEGER) AS position,
       unnest(string_split(diagnosis_codes, '|')) AS code
FROM current_claims WHERE diagnosis_codes IS NOT NULL
UNION ALL
SELECT claim_submission_id, 'procedure', CAST(generate_subscripts(string_split(procedure_codes, '|'), 1) AS INTEGER),
       unnest(string_split(procedure_codes, '|'))
FROM current_claims WHERE procedure_codes IS NOT NULL
