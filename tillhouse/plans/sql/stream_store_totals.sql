SELECT store_id, count(*) AS sales_count, sum(quantity_sold)::BIGINT AS units_sold,
    sum(total_sale)::BIGINT AS total_sale, max(sale_date) AS last_sale_date
FROM {{sync_sales}}
GROUP BY ALL
