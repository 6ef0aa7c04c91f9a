-- One event day of the current feed in the archive's columns.
SELECT arrest_key, arrest_date, pd_cd AS pd_id, pd_desc, ky_cd AS ky_id, ofns_desc, law_code, law_cat_cd,
       arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd,
       latitude, longitude, CAST(NULL AS VARCHAR) AS lon_lat
FROM arrest_feed WHERE TRY_CAST(substr(arrest_date, 1, 10) AS DATE) = DATE '2025-07-15'
