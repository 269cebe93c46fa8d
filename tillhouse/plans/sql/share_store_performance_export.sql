WITH sales AS {{backfill_sales}}, stores AS {{parts/masked_stores}}, revenue AS {{backfill_revenue}}
FROM {{parts/store_performance}}
