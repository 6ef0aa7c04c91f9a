-- ky history after daily snapshots 2025-06-01..2025-07-30: materialise every
-- day's snapshot source (latest row per code among rows landed so far), then
-- start a version wherever a code's description differs from the day before.
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), src AS (
  SELECT days.d, a.ky_cd, a.ofns_desc,
         row_number() OVER (PARTITION BY days.d, a.ky_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM days JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= days.d
  WHERE a.ky_cd IS NOT NULL
), state AS (
  SELECT d, ky_cd, ofns_desc,
         lag(ofns_desc) OVER (PARTITION BY ky_cd ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY ky_cd ORDER BY d) AS n
  FROM src WHERE rn = 1
), starts AS (
  SELECT ky_cd AS ky_id, ofns_desc, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM state WHERE n = 1 OR prev IS DISTINCT FROM ofns_desc
)
SELECT ky_id, ofns_desc AS ky_desc, valid_from,
       lead(valid_from) OVER (PARTITION BY ky_id ORDER BY valid_from) AS valid_to
FROM starts
