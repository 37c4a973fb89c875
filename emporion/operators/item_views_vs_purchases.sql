SELECT itemid AS item_id, CAST(COUNT(*) FILTER (WHERE t = 'view') AS BIGINT) AS views, CAST(COUNT(*) FILTER (WHERE t = 'transaction') AS BIGINT) AS purchases
FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events) GROUP BY itemid HAVING COUNT(*) FILTER (WHERE t = 'view') > 500 ORDER BY purchases DESC, item_id LIMIT 10
