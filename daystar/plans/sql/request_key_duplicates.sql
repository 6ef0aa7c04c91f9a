-- Requests landed more than once.
SELECT unique_key, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT fetched_at) AS BIGINT) AS fetches
FROM request_feed GROUP BY unique_key HAVING count(*) > 1
