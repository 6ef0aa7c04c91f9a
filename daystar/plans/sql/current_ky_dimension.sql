-- Open version of every ky code.
WITH ky_days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), ky_src AS (
  SELECT dd.d, a.ky_cd AS code, a.ofns_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.ky_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM ky_days dd JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= dd.d
  WHERE a.ky_cd IS NOT NULL 
), ky_state AS (
  SELECT d, code, descr,
         lag(descr) OVER (PARTITION BY code ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY code ORDER BY d) AS n
  FROM ky_src WHERE rn = 1
), ky_starts AS (
  SELECT code, descr, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM ky_state WHERE n = 1 OR prev IS DISTINCT FROM descr
), ky_hist AS (
  SELECT code, descr, valid_from,
         lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to
  FROM ky_starts
), ky_dim AS (
  SELECT md5(code || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS sk, code, descr,
         valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
  FROM ky_hist
)
SELECT sk AS ky_sk, code AS ky_id, descr AS ky_desc, valid_from, valid_to, is_current FROM ky_dim WHERE is_current = 1
