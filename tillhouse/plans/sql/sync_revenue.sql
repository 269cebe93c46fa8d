-- A key ends up with its first insert at or after its last clearing. If it was never cleared, its
-- backfilled rows come before any insert.
WITH seed AS {{backfill_revenue}},
revenue_raw AS (
    SELECT revenue.*, batch_no, change_action, is_update FROM raw_changes WHERE entity = 'revenue'
), changes AS {{backfill_revenue}},
cleared AS (
    SELECT revenue_id, max(batch_no) AS cleared_in FROM changes
    WHERE change_action = 'DELETE' OR is_update
    GROUP BY ALL
), kept AS (FROM seed ANTI JOIN cleared USING (revenue_id))
FROM kept
UNION ALL
SELECT revenue_id, store_id, revenue_amount, revenue_date, region
FROM changes ANTI JOIN kept USING (revenue_id) LEFT JOIN cleared USING (revenue_id)
WHERE change_action = 'INSERT' AND batch_no >= ifnull(cleared_in, batch_no)
QUALIFY revenue_id IS NULL OR row_number() OVER (
    PARTITION BY revenue_id
    ORDER BY batch_no, revenue_date DESC NULLS LAST, revenue_amount DESC,
        store_id NULLS LAST, region NULLS LAST
) = 1
