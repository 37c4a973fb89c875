WITH p AS (SELECT customer_state AS s, customer_city AS c FROM buyers UNION ALL SELECT seller_state, seller_city FROM sellers UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation),
n AS (SELECT upper(regexp_replace(s, '^\s+|\s+$', '', 'g')) AS state, lower(regexp_replace(c, '^\s+|\s+$', '', 'g')) AS city, COUNT(*) AS n FROM p WHERE s IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2),
v AS (SELECT a.state, a.city, a.n AS city_rows, b.city AS common_city, b.n AS common_rows, levenshtein(strip_accents(a.city), strip_accents(b.city)) AS edits,
  row_number() OVER (PARTITION BY a.state, a.city ORDER BY b.n DESC, b.city) AS r
  FROM n a JOIN n b ON a.state = b.state AND (b.n > a.n OR b.n = a.n AND b.city < a.city) AND levenshtein(strip_accents(a.city), strip_accents(b.city)) <= 1)
SELECT state, city, city_rows, common_city, common_rows, CAST(edits AS INT) AS edits FROM v WHERE r = 1
