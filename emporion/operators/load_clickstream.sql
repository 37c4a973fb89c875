SELECT visitorid, lower(regexp_replace(event, '^\s+|\s+$', '', 'g')) AS event, itemid, epoch_ms(timestamp) AS event_datetime FROM web_events
