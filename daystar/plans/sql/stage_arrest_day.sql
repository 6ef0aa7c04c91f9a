-- Arrests whose event day is 2025-07-15, codes renamed.
WITH ev AS (
  SELECT *, CASE WHEN (regexp_full_match(arrest_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
         AND try_cast(substr(arrest_date, 1, 10) AS DATE) IS NOT NULL
         AND (length(arrest_date) = 10 OR try_strptime(substr(arrest_date, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL)) THEN CAST(substr(arrest_date, 1, 10) AS DATE) END AS ev_day FROM arrest_feed
)
SELECT arrest_key, arrest_date, pd_cd AS pd_id, pd_desc, ky_cd AS ky_id, ofns_desc, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, geocoded_column
FROM ev WHERE ev_day = DATE '2025-07-15'
