-- Landed files whose UTC landing day is after their folder's date.
SELECT path, source_name, landed_date,
       CAST(date_diff('day', landed_date, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM landed_files
WHERE CAST(timezone('UTC', landed_at) AS DATE) > landed_date
