-- Snapshots of each day's own batch that close absent codes: a version is a
-- run of consecutive snapshot days on which the code is present with one description.
WITH snap_days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS next_d, row_number() OVER (ORDER BY d) AS i
  FROM (SELECT DISTINCT CAST(partition_date AS DATE) AS d FROM arrest_feed
        WHERE CAST(partition_date AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-07-30')
), day_latest AS (
  SELECT code, d, descr FROM (
    SELECT pd_cd AS code, CAST(partition_date AS DATE) AS d, pd_desc AS descr,
           row_number() OVER (PARTITION BY pd_cd, partition_date ORDER BY fetched_at DESC, arrest_key DESC) AS rn
    FROM arrest_feed WHERE pd_cd IS NOT NULL
      AND CAST(partition_date AS DATE) BETWEEN DATE '2025-06-01' AND DATE '2025-07-30') WHERE rn = 1
), grid AS (
  SELECT c.code, s.d, s.next_d, s.i, l.code IS NOT NULL AS present, l.descr
  FROM (SELECT DISTINCT code FROM day_latest) c CROSS JOIN snap_days s
  LEFT JOIN day_latest l ON l.code = c.code AND l.d = s.d
), marked AS (
  SELECT *, CASE WHEN present AND NOT coalesce(lag(present) OVER w AND (lag(descr) OVER w IS NOT DISTINCT FROM descr), false)
                 THEN 1 ELSE 0 END AS starts
  FROM grid WINDOW w AS (PARTITION BY code ORDER BY i)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY code ORDER BY i) AS run FROM marked WHERE present
)
SELECT code AS pd_id, arg_min(descr, i) AS pd_desc, CAST(min(d) + INTERVAL 1 DAY AS TIMESTAMP) AS valid_from,
       CAST(NULLIF(arg_max(coalesce(next_d, DATE '9999-12-31'), i), DATE '9999-12-31') + INTERVAL 1 DAY AS TIMESTAMP) AS valid_to
FROM runs GROUP BY code, run
