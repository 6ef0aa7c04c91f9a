-- Archive-years fact, keyed to versions replayed from archive rows before 2025.
WITH arch AS (SELECT * FROM arrest_archive WHERE year(CAST(partition_date AS DATE)) < 2025),
pd_days AS (
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), pd_src AS (
  SELECT dd.d, a.pd_cd AS code, a.pd_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.pd_cd ORDER BY a.arrest_key DESC) AS rn
  FROM pd_days dd JOIN arch a ON CAST(a.partition_date AS DATE) <= dd.d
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
  SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
), ky_src AS (
  SELECT dd.d, a.ky_cd AS code, a.ofns_desc AS descr,
         row_number() OVER (PARTITION BY dd.d, a.ky_cd ORDER BY a.arrest_key DESC) AS rn
  FROM ky_days dd JOIN arch a ON CAST(a.partition_date AS DATE) <= dd.d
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
ev AS (
  SELECT * EXCLUDE (lon_lat), CAST(NULL AS STRUCT(type VARCHAR, coordinates DOUBLE[])) AS geocoded_column, CASE WHEN (regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) THEN CAST(substr(arrest_date, 1, 10) AS DATE) END AS ev_day FROM arch
),
fact AS (
  SELECT e.arrest_key, e.arrest_date, p.sk AS pd_sk, k.sk AS ky_sk, e.pd_cd AS pd_id, e.ky_cd AS ky_id,
         e.law_code, e.law_cat_cd, e.arrest_boro, e.arrest_precinct, e.jurisdiction_code, e.age_group, e.perp_sex, e.perp_race, e.x_coord_cd, e.y_coord_cd, e.latitude, e.longitude, e.geocoded_column, e.ev_day AS partition_date
  FROM ev e
  LEFT JOIN pd_dim p ON p.code = e.pd_cd AND p.valid_from <= e.ev_day + INTERVAL 1 DAY AND (p.valid_to IS NULL OR e.ev_day + INTERVAL 1 DAY < p.valid_to)
  LEFT JOIN ky_dim k ON k.code = e.ky_cd AND k.valid_from <= e.ev_day + INTERVAL 1 DAY AND (k.valid_to IS NULL OR e.ev_day + INTERVAL 1 DAY < k.valid_to)
  WHERE e.ev_day BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
)
SELECT arrest_key, arrest_date, pd_sk, ky_sk, pd_id, ky_id, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, geocoded_column, partition_date FROM fact
