WITH s AS (SELECT COUNT(*) FILTER (WHERE g = 'A') AS na, COUNT(*) FILTER (WHERE g = 'B') AS nb,
  COALESCE(SUM(conv) FILTER (WHERE g = 'A'), 0) AS ca, COALESCE(SUM(conv) FILTER (WHERE g = 'B'), 0) AS cb FROM (SELECT visitorid, MAX(CASE WHEN t = 'transaction' THEN 1 ELSE 0 END) AS conv, CASE WHEN visitorid % 2 = 0 THEN 'A' ELSE 'B' END AS g FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) WHERE visitorid IS NOT NULL GROUP BY visitorid)),
p AS (SELECT na, nb, CAST(ca AS DOUBLE) / NULLIF(na, 0) AS pa, CAST(cb AS DOUBLE) / NULLIF(nb, 0) AS pb, CAST(ca + cb AS DOUBLE) / NULLIF(na + nb, 0) AS pp FROM s),
z AS (SELECT *, sqrt(pp * (1 - pp) * (1.0 / NULLIF(na, 0) + 1.0 / NULLIF(nb, 0))) AS se FROM p),
zz AS (SELECT *, CASE WHEN se > 0 THEN (pa - pb) / se END AS z FROM z)
SELECT CAST(round(CAST((pa * 100) AS DECIMAL(38,12)), 3) AS DOUBLE) AS group_a_conversion_pct, CAST(round(CAST((pb * 100) AS DECIMAL(38,12)), 3) AS DOUBLE) AS group_b_conversion_pct, CAST(na AS BIGINT) AS group_a_size, CAST(nb AS BIGINT) AS group_b_size,
  CAST(round(CAST(((pa - pb) * 100) AS DECIMAL(38,12)), 3) AS DOUBLE) AS difference_pct_points, CAST(round(CAST((z) AS DECIMAL(38,12)), 3) AS DOUBLE) AS z_score, abs(CAST(round(CAST((z) AS DECIMAL(38,12)), 3) AS DOUBLE)) AS abs_z_score,
  CASE WHEN z > 0 THEN 'Group A converts better' WHEN z < 0 THEN 'Group B converts better' ELSE 'No difference' END AS winning_group,
  CASE WHEN abs(CAST(round(CAST((z) AS DECIMAL(38,12)), 3) AS DOUBLE)) >= 2.576 THEN 'Statistically significant at 99% confidence' WHEN abs(CAST(round(CAST((z) AS DECIMAL(38,12)), 3) AS DOUBLE)) >= 1.960 THEN 'Statistically significant at 95% confidence'
    WHEN abs(CAST(round(CAST((z) AS DECIMAL(38,12)), 3) AS DOUBLE)) >= 1.645 THEN 'Statistically significant at 90% confidence' ELSE 'Not statistically significant — could be random variation' END AS significance_conclusion
FROM zz
