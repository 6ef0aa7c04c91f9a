-- Job days whose latest run did not succeed, or that never ran.
WITH days AS (SELECT strftime(CAST(d AS DATE), '%Y-%m-%d') AS k FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)),
jobs AS (SELECT * FROM (VALUES ('request_landing'), ('arrest_landing'), ('arrest_star')) j(job_name)),
latest AS (
  SELECT job_name, partition_key, arg_max(status, (run_ts, run_id)) AS last_status, arg_max(run_id, (run_ts, run_id)) AS last_run_id
  FROM load_runs GROUP BY ALL
)
SELECT j.job_name, d.k AS partition_key, l.last_status, l.last_run_id
FROM jobs j CROSS JOIN days d LEFT JOIN latest l ON l.job_name = j.job_name AND l.partition_key = d.k
WHERE l.last_status IS NULL OR l.last_status <> 'SUCCESS'
