-- The backfill of the raw table as it stands after all changes.
WITH counted AS (
    SELECT *, 1 AS copies FROM store_sales_raw
    UNION ALL
    SELECT sale.*, if(change_action = 'INSERT', 1, -1) FROM raw_changes
    WHERE entity = 'sale'
), store_sales_raw AS (
    SELECT * EXCLUDE copies FROM counted GROUP BY ALL HAVING sum(copies) > 0
)
FROM {{backfill_sales}}
