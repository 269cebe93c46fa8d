SELECT device_id, event_timestamp AS last_seen, event_id AS last_event_id,
    event_type AS last_event_type, count(*) OVER device AS events,
    count(*) FILTER (event_type = 'Error') OVER device AS errors,
    max(event_timestamp) FILTER (event_type = 'Error') OVER device AS last_error_at
FROM it_live_raw
WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL
WINDOW device AS (PARTITION BY device_id)
QUALIFY row_number() OVER (
    PARTITION BY device_id
    ORDER BY event_timestamp DESC, event_id DESC NULLS LAST, event_type NULLS LAST
) = 1
