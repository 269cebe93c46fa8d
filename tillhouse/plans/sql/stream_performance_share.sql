WITH sales AS {{sync_sales}},
stores AS (
    SELECT * REPLACE ('XXX-XXX-' || right(contact_info, 4) AS contact_info) FROM {{sync_stores}}
), revenue AS {{sync_revenue}}
FROM {{parts/store_performance}}
