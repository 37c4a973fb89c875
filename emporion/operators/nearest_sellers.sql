WITH place AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(round(CAST(AVG(CAST(geolocation_lat AS DECIMAL(30,15))) AS DECIMAL(38,12)), 6)::DOUBLE) AS lat,
    radians(round(CAST(AVG(CAST(geolocation_lng AS DECIMAL(30,15))) AS DECIMAL(38,12)), 6)::DOUBLE) AS lng
  FROM geolocation GROUP BY 1),
b AS (SELECT DISTINCT customer_zip_code_prefix AS zip, lat, lng FROM buyers JOIN place ON zip = customer_zip_code_prefix),
s AS (SELECT seller_id, lat, lng FROM sellers JOIN place ON zip = seller_zip_code_prefix),
d AS (SELECT b.zip, seller_id, 2 * 6371 * asin(sqrt(least(pow(sin((s.lat - b.lat) / 2), 2) + cos(s.lat) * cos(b.lat) * pow(sin((s.lng - b.lng) / 2), 2), 1))) AS km FROM b, s),
n AS (SELECT *, row_number() OVER (PARTITION BY zip ORDER BY km, seller_id) AS n FROM d)
SELECT zip AS zip_code_prefix, CAST(n AS INT) AS seller_rank, seller_id, km AS distance_km FROM n WHERE n <= 5
