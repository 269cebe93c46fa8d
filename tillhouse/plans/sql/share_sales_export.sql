WITH sales AS {{backfill_sales}}, stores AS {{parts/masked_stores}}
FROM {{parts/sales_with_store}}
