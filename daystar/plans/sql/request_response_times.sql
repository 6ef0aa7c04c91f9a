-- Exact closing times per agency and complaint type, from the newest fetch of each request.
WITH newest AS (
  SELECT * FROM request_feed QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
), timed AS (
  SELECT agency, complaint_type, closed_date,
         date_diff('millisecond', try_strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g'),
                   try_strptime(closed_date, '%Y-%m-%dT%H:%M:%S.%g')) / 3600000.0 AS hours
  FROM newest
)
SELECT agency, complaint_type, count(*) AS requests, count(*) FILTER (closed_date IS NULL) AS open_requests,
       count(*) FILTER (hours >= 0) AS timed_requests,
       quantile_cont(hours, 0.5) FILTER (hours >= 0) AS median_hours,
       quantile_disc(hours, 0.9) FILTER (hours >= 0) AS p90_hours
FROM timed GROUP BY agency, complaint_type
