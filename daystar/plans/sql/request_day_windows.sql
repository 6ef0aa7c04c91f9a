-- Requests created on 2025-07-15 with both window flags.
WITH r AS (SELECT *, try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g') AS c FROM request_feed)
SELECT unique_key, created_date, CAST(partition_date AS DATE) AS partition_date,
       c BETWEEN TIMESTAMP '2025-07-15 00:00:00' AND TIMESTAMP '2025-07-15 23:59:59' AS in_closed_window,
       true AS in_half_open_window
FROM r WHERE c >= TIMESTAMP '2025-07-15 00:00:00' AND c < TIMESTAMP '2025-07-16 00:00:00'
