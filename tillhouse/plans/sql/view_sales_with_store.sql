WITH sales AS {{backfill_sales}}, stores AS {{backfill_stores}}
FROM {{parts/sales_with_store}}
