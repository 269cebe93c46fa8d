SELECT * REPLACE (round(sale_price)::BIGINT AS sale_price, round(total_sale)::BIGINT AS total_sale)
FROM (SELECT DISTINCT * FROM store_sales_raw WHERE COLUMNS(*) IS NOT NULL)
WHERE TRY_CAST(sale_price AS BIGINT) IS NOT NULL AND TRY_CAST(total_sale AS BIGINT) IS NOT NULL
