-- Rows and repeated submissions per source and UTC ISO weekday.
SELECT source_system, CAST(isodow(timezone('UTC', _ingested_at)) AS INTEGER) AS iso_weekday,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(DISTINCT (claim_submission_id, _ingested_at)) AS BIGINT) AS n_duplicates
FROM claim_submissions
GROUP BY ALL
