SELECT g AS test_group, CAST(COUNT(*) AS BIGINT) AS sample_size, CAST(SUM(conv) AS BIGINT) AS conversions,
  CAST(round(CAST(((CAST(SUM(conv) AS DOUBLE) * 100 / NULLIF(CAST(COUNT(*) AS DOUBLE), 0))) AS DECIMAL(38,12)), 3) AS DOUBLE) AS conversion_rate_pct, CAST(SUM(conv) AS DOUBLE) / COUNT(*) AS conversion_rate FROM (SELECT visitorid, MAX(CASE WHEN t = 'transaction' THEN 1 ELSE 0 END) AS conv, CASE WHEN visitorid % 2 = 0 THEN 'A' ELSE 'B' END AS g FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) WHERE visitorid IS NOT NULL GROUP BY visitorid) GROUP BY g
