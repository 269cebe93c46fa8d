SELECT stores.store_id, city, store_manager, store_name, contact_info, extension,
    fsum(revenue_amount) AS total_revenue, sum(sales.total_sale)::DECIMAL(38, 0) AS total_sale
FROM revenue
LEFT JOIN sales ON sales.store_id = revenue.store_id
LEFT JOIN stores ON stores.store_id = revenue.store_id
GROUP BY ALL
