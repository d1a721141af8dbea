-- Responses from sources the registry does not know.
SELECT response_id, source_name, fetch_id, page FROM api_responses r
WHERE NOT EXISTS (SELECT 1 FROM claim_sources s WHERE s.source_name = r.source_name)
