SELECT 1 AS stage_order, 'View' AS stage_name, CAST(V AS BIGINT) AS stage_event_count, CASE WHEN V <> 0 THEN 100.0 END AS pct_of_total_views, CAST(NULL AS DOUBLE) AS drop_off_from_previous_stage FROM (SELECT COUNT(*) FILTER (WHERE t = 'view') AS V, COUNT(*) FILTER (WHERE t = 'addtocart') AS A, COUNT(*) FILTER (WHERE t = 'transaction') AS T FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events))
UNION ALL SELECT 2, 'Add to Cart', CAST(A AS BIGINT), CAST(round(CAST(((CAST(A AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE), CAST(round(CAST(((CAST(V - A AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) FROM (SELECT COUNT(*) FILTER (WHERE t = 'view') AS V, COUNT(*) FILTER (WHERE t = 'addtocart') AS A, COUNT(*) FILTER (WHERE t = 'transaction') AS T FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events))
UNION ALL SELECT 3, 'Transaction', CAST(T AS BIGINT), CAST(round(CAST(((CAST(T AS DOUBLE) * 100 / NULLIF(CAST(V AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE), CAST(round(CAST(((CAST(A - T AS DOUBLE) * 100 / NULLIF(CAST(A AS DOUBLE), 0))) AS DECIMAL(38,12)), 2) AS DOUBLE) FROM (SELECT COUNT(*) FILTER (WHERE t = 'view') AS V, COUNT(*) FILTER (WHERE t = 'addtocart') AS A, COUNT(*) FILTER (WHERE t = 'transaction') AS T FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events))
