SELECT CASE WHEN length(CAST(geolocation_zip_code_prefix AS VARCHAR)) >= 5 THEN CAST(geolocation_zip_code_prefix AS VARCHAR) ELSE lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0') END AS zip_code_prefix,
  CAST(round(CAST((AVG(CAST(geolocation_lat AS DECIMAL(30,15)))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS latitude, CAST(round(CAST((AVG(CAST(geolocation_lng AS DECIMAL(30,15)))) AS DECIMAL(38,12)), 6) AS DOUBLE) AS longitude
FROM geolocation GROUP BY geolocation_zip_code_prefix
