FROM {{backfill_revenue}} WHERE store_id = 'ST001'
