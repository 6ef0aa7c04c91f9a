-- Archive rows before 2025 and current-feed rows of 2025, in the current layout.
SELECT arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, CAST(NULL AS STRUCT(type VARCHAR, coordinates DOUBLE[])) AS geocoded_column, CAST(partition_date AS DATE) AS partition_date
FROM arrest_archive WHERE year(CAST(partition_date AS DATE)) < 2025
UNION ALL
SELECT arrest_key, arrest_date, pd_cd, pd_desc, ky_cd, ofns_desc, law_code, law_cat_cd, arrest_boro, arrest_precinct, jurisdiction_code, age_group, perp_sex, perp_race, x_coord_cd, y_coord_cd, latitude, longitude, geocoded_column, CAST(partition_date AS DATE) FROM arrest_feed WHERE year(CAST(partition_date AS DATE)) = 2025
