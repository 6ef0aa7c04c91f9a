-- Records repeated within one fetch.
SELECT arrest_key, fetched_at, CAST(count(*) AS BIGINT) AS copies FROM arrest_feed GROUP BY ALL HAVING count(*) > 1
