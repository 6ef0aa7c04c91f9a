-- Open version of every pd code.
WITH pd_days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)
), pd_src AS (
  SELECT dd.d, a.pd_cd AS code, a.pd_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.pd_cd ORDER BY a.fetched_at DESC, a.arrest_key DESC) AS rn
  FROM pd_days dd JOIN arrest_feed a ON CAST(a.partition_date AS DATE) <= dd.d
  WHERE a.pd_cd IS NOT NULL 
), pd_state AS (
  SELECT d, code, descr,
         lag(descr) OVER (PARTITION BY code ORDER BY d) AS prev,
         row_number() OVER (PARTITION BY code ORDER BY d) AS n
  FROM pd_src WHERE rn = 1
), pd_starts AS (
  SELECT code, descr, CAST(d + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from
  FROM pd_state WHERE n = 1 OR prev IS DISTINCT FROM descr
), pd_hist AS (
  SELECT code, descr, valid_from,
         lead(valid_from) OVER (PARTITION BY code ORDER BY valid_from) AS valid_to
  FROM pd_starts
), pd_dim AS (
  SELECT md5(code || '-' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) AS sk, code, descr,
         valid_from, valid_to, CAST(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_current
  FROM pd_hist
)
SELECT sk AS pd_sk, code AS pd_id, descr AS pd_desc, valid_from, valid_to, is_current FROM pd_dim WHERE is_current = 1
