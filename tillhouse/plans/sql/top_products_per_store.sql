SELECT store_id,
    (row_number() OVER (PARTITION BY store_id ORDER BY units_sold DESC, product))::INT
        AS product_rank,
    product, units_sold,
    (sum(units_sold) OVER (PARTITION BY product))::BIGINT AS chain_units,
    (rank() OVER (PARTITION BY product ORDER BY units_sold DESC))::INT AS store_rank
FROM (
    SELECT store_id, product, sum(quantity_sold)::BIGINT AS units_sold
    FROM {{backfill_sales}} GROUP BY ALL
)
QUALIFY product_rank <= 3
