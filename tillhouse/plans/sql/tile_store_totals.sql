SELECT total_revenue, total_sale, store_id FROM {{view_store_performance}}
