WITH
inserted AS (SELECT sale.* FROM raw_changes WHERE entity = 'sale' AND change_action = 'INSERT'),
deleted AS (SELECT sale.* FROM raw_changes WHERE entity = 'sale' AND change_action = 'DELETE'),
staged_deletes AS (
    FROM (FROM deleted EXCEPT ALL FROM inserted)
    WHERE COLUMNS(['sales_id', 'store_id', 'product', 'quantity_sold']) IS NOT NULL
), staged_inserts AS (
    SELECT * REPLACE (
        TRY_CAST(round(sale_price) AS BIGINT) AS sale_price,
        TRY_CAST(round(total_sale) AS BIGINT) AS total_sale
    )
    FROM (FROM inserted EXCEPT ALL FROM deleted)
)
FROM {{backfill_sales}} AS target ANTI JOIN staged_deletes USING (sales_id)
UNION ALL
FROM staged_inserts WHERE COLUMNS(*) IS NOT NULL
