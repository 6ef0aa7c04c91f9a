-- Rows per feed and day of the span.
WITH days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-06-01', DATE '2025-07-31', INTERVAL 1 DAY) t(d)),
c AS (
  SELECT 'arrests' AS feed, CAST(partition_date AS DATE) AS d, count(*) AS n FROM arrest_feed GROUP BY 1, 2
  UNION ALL SELECT 'requests', CAST(partition_date AS DATE), count(*) FROM request_feed GROUP BY 1, 2
)
SELECT f.feed, days.d AS partition_date, CAST(coalesce(c.n, 0) AS BIGINT) AS records,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'missing' END AS status
FROM days CROSS JOIN (VALUES ('arrests'), ('requests')) f(feed) LEFT JOIN c ON c.feed = f.feed AND c.d = days.d
