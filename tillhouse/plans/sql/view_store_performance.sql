WITH sales AS {{backfill_sales}}, stores AS {{backfill_stores}}, revenue AS {{backfill_revenue}}
FROM {{parts/store_performance}}
