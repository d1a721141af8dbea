-- Current claims whose code lists hold a piece shorter than three characters.
SELECT * FROM (
  SELECT claim_submission_id,
         CAST(coalesce(len(list_filter(string_split(diagnosis_codes, '|'), lambda x: length(x) < 3)), 0) AS INTEGER) AS bad_diagnosis,
         CAST(coalesce(len(list_filter(string_split(procedure_codes, '|'), lambda x: length(x) < 3)), 0) AS INTEGER) AS bad_procedure
  FROM current_claims
) WHERE bad_diagnosis > 0 OR bad_procedure > 0
