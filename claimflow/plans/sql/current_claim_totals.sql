-- Current claims per claim type: counts, missing values and billed total.
SELECT claim_type, CAST(count(*) AS BIGINT) AS n_claims,
       CAST(count(*) FILTER (WHERE date_of_service IS NULL) AS BIGINT) AS n_null_date,
       CAST(count(*) FILTER (WHERE total_billed_amount_usd IS NULL) AS BIGINT) AS n_null_amount,
       CAST(sum(total_billed_amount_usd) AS DECIMAL(22,2)) AS billed_total
FROM current_claims GROUP BY claim_type
