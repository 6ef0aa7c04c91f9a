-- Late rows per landing day.
WITH ev AS (
  SELECT *, CASE WHEN (regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) THEN CAST(substr(arrest_date, 1, 10) AS DATE) END AS ev_day FROM arrest_feed
)
SELECT CAST(partition_date AS DATE) AS partition_date, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(max(CAST(partition_date AS DATE) - ev_day) AS INTEGER) AS max_lag_days
FROM ev WHERE ev_day < CAST(partition_date AS DATE) GROUP BY 1
