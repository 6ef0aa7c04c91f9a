-- Repeated values in columns that must be unique.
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
),
ky_days AS (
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
),
spd AS (SELECT DISTINCT pd_cd AS v, pd_desc FROM arrest_feed WHERE pd_cd IS NOT NULL),
sky AS (SELECT DISTINCT ky_cd AS v, ofns_desc FROM arrest_feed WHERE ky_cd IS NOT NULL)
SELECT 'staged_pd' AS model, 'pd_id' AS column_name, v AS value, CAST(count(*) AS BIGINT) AS n FROM spd GROUP BY v HAVING count(*) > 1
UNION ALL SELECT 'staged_ky', 'ky_id', v, count(*) FROM sky GROUP BY v HAVING count(*) > 1
UNION ALL SELECT 'dim_pd', 'pd_sk', sk, count(*) FROM pd_dim GROUP BY sk HAVING count(*) > 1
UNION ALL SELECT 'dim_pd', 'pd_id', code, count(*) FROM pd_dim GROUP BY code HAVING count(*) > 1
UNION ALL SELECT 'dim_ky', 'ky_sk', sk, count(*) FROM ky_dim GROUP BY sk HAVING count(*) > 1
UNION ALL SELECT 'dim_ky', 'ky_id', code, count(*) FROM ky_dim GROUP BY code HAVING count(*) > 1
