WITH devices AS (
    SELECT DISTINCT device_id, department, device_type FROM it_infrastructure_raw
    WHERE device_id IS NOT NULL
)
SELECT *, errors / nullif(events, 0) AS error_rate
FROM (
    SELECT department, device_type, count(DISTINCT devices.device_id) AS devices,
        count(*) FILTER (sent.device_id IS NULL) AS silent_devices,
        count(sent.device_id) AS events, count(*) FILTER (event_type = 'Error') AS errors
    FROM devices LEFT JOIN it_live_raw AS sent ON sent.device_id = devices.device_id
    GROUP BY ALL
)
