-- Every request beside every day.
WITH newest AS (
  SELECT agency, try_cast(created_date AS TIMESTAMP) AS created, try_cast(closed_date AS TIMESTAMP) AS closed FROM request_feed
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
), timed AS (
  SELECT agency, CAST(created AS DATE) AS created, CAST(closed AS DATE) AS closed FROM newest
  WHERE created IS NOT NULL AND (closed IS NULL OR closed >= created)
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), agencies AS (SELECT DISTINCT agency FROM request_feed)
SELECT a.agency, day, count(*) FILTER (created = day) AS opened, count(*) FILTER (closed = day) AS closed,
       count(*) FILTER (created <= day AND (closed IS NULL OR closed > day)) AS open_requests,
       CAST(day - min(created) FILTER (created <= day AND (closed IS NULL OR closed > day)) AS INTEGER) AS oldest_open_days
FROM agencies a CROSS JOIN days LEFT JOIN timed t ON t.agency = a.agency
GROUP BY a.agency, day
