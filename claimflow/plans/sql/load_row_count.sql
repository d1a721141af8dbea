-- Rows the batch brings in, duplicates included.
SELECT CAST(count(*) AS BIGINT) AS rows_loaded FROM normalised_batch
