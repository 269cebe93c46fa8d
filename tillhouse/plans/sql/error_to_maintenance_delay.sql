WITH failures AS (
    SELECT device_id, event_timestamp AS error_at, count(*) AS errors FROM it_live_raw
    WHERE event_type = 'Error' AND device_id IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY ALL
), answered AS (
    SELECT *, (
        SELECT min(event_timestamp) FROM it_live_raw AS later
        WHERE later.device_id = failures.device_id
            AND event_type = 'Maintenance' AND event_timestamp >= error_at
    ) AS maintained_at
    FROM failures
)
SELECT *, date_sub('second', error_at, maintained_at) AS wait_seconds FROM answered
