WITH sales AS {{backfill_sales}},
stores AS (SELECT DISTINCT * EXCLUDE region FROM {{backfill_stores}}),
booked AS (SELECT store_id, fsum(revenue_amount) AS amount FROM {{backfill_revenue}} GROUP BY ALL),
totals AS (
    SELECT *, (SELECT sum(total_sale) FROM sales WHERE sales.store_id = booked.store_id) AS sold
    FROM booked
)
SELECT stores.store_id, city, store_manager, store_name, contact_info, extension,
    fsum(amount) AS total_revenue, sum(sold)::DECIMAL(38, 0) AS total_sale
FROM totals LEFT JOIN stores ON stores.store_id = totals.store_id
GROUP BY ALL
