SELECT ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][wd] AS weekday, CAST(wd AS INTEGER) AS weekday_order, CAST(COUNT(*) FILTER (WHERE h = 0) AS BIGINT) AS "0", CAST(COUNT(*) FILTER (WHERE h = 1) AS BIGINT) AS "1", CAST(COUNT(*) FILTER (WHERE h = 2) AS BIGINT) AS "2", CAST(COUNT(*) FILTER (WHERE h = 3) AS BIGINT) AS "3", CAST(COUNT(*) FILTER (WHERE h = 4) AS BIGINT) AS "4", CAST(COUNT(*) FILTER (WHERE h = 5) AS BIGINT) AS "5", CAST(COUNT(*) FILTER (WHERE h = 6) AS BIGINT) AS "6", CAST(COUNT(*) FILTER (WHERE h = 7) AS BIGINT) AS "7", CAST(COUNT(*) FILTER (WHERE h = 8) AS BIGINT) AS "8", CAST(COUNT(*) FILTER (WHERE h = 9) AS BIGINT) AS "9", CAST(COUNT(*) FILTER (WHERE h = 10) AS BIGINT) AS "10", CAST(COUNT(*) FILTER (WHERE h = 11) AS BIGINT) AS "11", CAST(COUNT(*) FILTER (WHERE h = 12) AS BIGINT) AS "12", CAST(COUNT(*) FILTER (WHERE h = 13) AS BIGINT) AS "13", CAST(COUNT(*) FILTER (WHERE h = 14) AS BIGINT) AS "14", CAST(COUNT(*) FILTER (WHERE h = 15) AS BIGINT) AS "15", CAST(COUNT(*) FILTER (WHERE h = 16) AS BIGINT) AS "16", CAST(COUNT(*) FILTER (WHERE h = 17) AS BIGINT) AS "17", CAST(COUNT(*) FILTER (WHERE h = 18) AS BIGINT) AS "18", CAST(COUNT(*) FILTER (WHERE h = 19) AS BIGINT) AS "19", CAST(COUNT(*) FILTER (WHERE h = 20) AS BIGINT) AS "20", CAST(COUNT(*) FILTER (WHERE h = 21) AS BIGINT) AS "21", CAST(COUNT(*) FILTER (WHERE h = 22) AS BIGINT) AS "22", CAST(COUNT(*) FILTER (WHERE h = 23) AS BIGINT) AS "23"
FROM (SELECT isodow(ts) AS wd, hour(ts) AS h FROM (SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS t, CAST(epoch_ms(timestamp) AS DATE) AS d, itemid, epoch_ms(timestamp) AS ts FROM web_events)) GROUP BY wd
