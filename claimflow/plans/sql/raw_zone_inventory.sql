-- Files, bytes, unparsable files and claim entries per feed, source and landed date.
WITH parsed AS (
  SELECT feed, source_name, landed_date, content, try(json(content)) AS j FROM landed_files
), labelled AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_object FROM parsed
)
SELECT feed, source_name, landed_date,
       CAST(count(*) AS BIGINT) AS n_files,
       CAST(coalesce(sum(octet_length(encode(content))), 0) AS BIGINT) AS n_bytes,
       CAST(count(*) FILTER (WHERE NOT is_object) AS BIGINT) AS n_bad_files,
       CAST(coalesce(sum(CASE WHEN is_object AND json_type(j -> 'claims') = 'ARRAY'
                              THEN json_array_length(j -> 'claims') END), 0) AS BIGINT) AS n_claims
FROM labelled
GROUP BY feed, source_name, landed_date
