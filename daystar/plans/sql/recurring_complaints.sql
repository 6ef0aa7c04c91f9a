WITH newest AS (
  SELECT bbl, complaint_type, try_cast(created_date AS TIMESTAMP) AS made, closed_date FROM request_feed
  QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
), marked AS (
  SELECT *, coalesce(made - lag(made) OVER (PARTITION BY bbl, complaint_type ORDER BY made) <= INTERVAL 168 HOURS, false) AS goes_on
  FROM newest WHERE bbl IS NOT NULL AND made IS NOT NULL
), numbered AS (
  SELECT *, sum(CAST(NOT goes_on AS INTEGER)) OVER (PARTITION BY bbl, complaint_type ORDER BY made ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
)
SELECT bbl, complaint_type, min(made) AS episode_start, max(made) AS episode_end, count(*) AS requests,
       count(*) FILTER (closed_date IS NULL) AS open_requests
FROM numbered GROUP BY bbl, complaint_type, episode HAVING count(*) > 1
