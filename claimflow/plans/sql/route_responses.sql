-- Responses of registered sources with the decoder the registry selects.
SELECT r.response_id, r.source_name, s.feed, s.api_version,
       CASE WHEN s.feed = 'provider' THEN 'clearinghouse_json'
            WHEN s.feed = 'hospital' AND s.api_version = 'v2' THEN 'hospital_json'
            WHEN s.api_version = 'v1' THEN 'hospital_xml' END AS decoder
FROM api_responses r JOIN claim_sources s ON r.source_name = s.source_name
