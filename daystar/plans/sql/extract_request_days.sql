WITH newest AS (
    SELECT * FROM request_feed
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
), asked AS (
    SELECT *, CAST(created_date[1:10] AS DATE) AS day
    FROM newest
    WHERE regexp_matches(created_date, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?$')
      AND created_date >= '2025-07-01' AND created_date < '2025-07-08'
)
SELECT * EXCLUDE (partition_date, fetched_at, day), day AS partition_date,
       (row_number() OVER (PARTITION BY day ORDER BY unique_key) - 1) // 100 * 100 AS page_offset
FROM asked
