-- Versioned pd dimension: the daily-snapshot history with its surrogate key
-- (md5 of code, '-', valid_from text) and current flag.
WITH days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), src AS (
  SELECT days.d, a.pd_cd, a.pd_desc,
         row_number() OVER (PARTITION BY days.d, a.pd_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM days JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= days.d
  WHERE a.pd_cd IS NOT NULL
), state AS (
  SELECT d, pd_cd, pd_desc,
         lag(pd_desc) OVER (PARTITION BY pd_cd ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY pd_cd ORDER BY d) AS n
  FROM src WHERE rn = 1
), starts AS (
  SELECT pd_cd AS pd_id, pd_desc, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM state WHERE n = 1 OR prev IS DISTINCT FROM pd_desc
), hist AS (
  SELECT pd_id, pd_desc, valid_from,
         lead(valid_from) OVER (PARTITION BY pd_id ORDER BY valid_from) AS valid_to
  FROM starts
)
SELECT md5(pd_id || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS pd_sk, pd_id, pd_desc,
       valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
FROM hist
