WITH arrests AS (
  SELECT arrest_key, CASE WHEN regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                          THEN try_cast(substr(arrest_date, 1, 10) AS DATE) END AS event_day,
         try_cast(x_coord_cd AS DOUBLE) AS x, try_cast(y_coord_cd AS DOUBLE) AS y
  FROM arrest_feed QUALIFY row_number() OVER (PARTITION BY arrest_key ORDER BY fetched_at DESC) = 1
), requests AS (
  SELECT unique_key, CAST(try_cast(created_date AS TIMESTAMP) AS DATE) AS made, x_coordinate_state_plane AS rx, y_coordinate_state_plane AS ry
  FROM request_feed QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY fetched_at DESC) = 1
), near AS (
  SELECT arrest_key, count(*) AS n, arg_min(unique_key, ((x - rx) ** 2 + (y - ry) ** 2, unique_key)) AS nearest
  FROM arrests JOIN requests ON made BETWEEN event_day - 7 AND event_day - 1 AND (x - rx) ** 2 + (y - ry) ** 2 <= 1000000
  GROUP BY arrest_key
)
SELECT arrest_key, event_day, CASE WHEN event_day IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL THEN coalesce(n, 0) END AS near_requests,
       nearest AS nearest_request
FROM arrests LEFT JOIN near USING (arrest_key)
