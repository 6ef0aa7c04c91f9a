-- Rows of either arrest table whose arrest date is missing or invalid.
SELECT 'current' AS feed, arrest_key, partition_date, arrest_date FROM arrest_feed WHERE NOT coalesce((regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)), false)
UNION ALL
SELECT 'archive', arrest_key, partition_date, arrest_date FROM arrest_archive WHERE NOT coalesce((regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)), false)
