SELECT store_id, product, sum(quantity_sold)::BIGINT AS units_sold
FROM {{view_sales_with_store}}
GROUP BY ALL
