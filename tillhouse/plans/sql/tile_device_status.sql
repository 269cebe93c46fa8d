SELECT count(device_id) AS events,
    sum(if(event_type = 'Login', 1, 0))::BIGINT AS login,
    sum(if(event_type = 'Error', 1, 0))::BIGINT AS error,
    sum(if(event_type = 'Shutdown', 1, 0))::BIGINT AS shutdown,
    sum(if(event_type = 'Device Check', 1, 0))::BIGINT AS device_check,
    sum(if(event_type = 'Maintenance', 1, 0))::BIGINT AS maintenance
FROM it_live_raw
