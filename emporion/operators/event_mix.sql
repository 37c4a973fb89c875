SELECT t AS event, CAST(COUNT(*) AS BIGINT) AS events, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS share_pct FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) GROUP BY t
