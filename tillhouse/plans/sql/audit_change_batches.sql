SELECT *, (sum(net_rows) OVER (PARTITION BY entity ORDER BY batch_no))::BIGINT AS running_net_rows
FROM (
    SELECT entity, batch_no,
        count(*) FILTER (change_action = 'INSERT' AND NOT is_update) AS inserts,
        count(*) FILTER (change_action = 'INSERT' AND is_update) AS updates,
        count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deletes,
        count(*) FILTER (change_action = 'INSERT') - count(*) FILTER (change_action = 'DELETE')
            AS net_rows
    FROM raw_changes
    GROUP BY ALL
)
