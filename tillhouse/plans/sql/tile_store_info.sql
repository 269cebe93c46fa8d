SELECT store_id, store_manager, store_name FROM {{view_store_performance_corrected}}
