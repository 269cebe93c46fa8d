SELECT *,
    (sum(day_total) OVER (
        PARTITION BY store_id ORDER BY sale_date RANGE INTERVAL 6 DAYS PRECEDING
    ))::BIGINT AS week_total,
    (sum(day_total) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date))::BIGINT
        AS year_to_date
FROM (
    SELECT store_id, sale_date, sum(total_sale)::BIGINT AS day_total
    FROM {{backfill_sales}} GROUP BY ALL
)
