SELECT date_trunc('hour', event_timestamp) AS hour_start, event_type, count(*) AS events
FROM it_live_raw
WHERE event_timestamp IS NOT NULL
GROUP BY ALL
