WITH places AS (
    SELECT DISTINCT ON (store_id) store_id, region, city FROM {{backfill_stores}}
    ORDER BY region, city
), placed AS (
    SELECT *, date_trunc('month', sale_date)::DATE AS month
    FROM {{backfill_sales}} AS sales LEFT JOIN places USING (store_id)
)
SELECT (3 - grouping(region) - grouping(city) - grouping(month))::INT AS level, region, city, month,
    count(*) AS sales_count, sum(quantity_sold)::BIGINT AS units_sold,
    sum(total_sale)::BIGINT AS total_sale
FROM placed
GROUP BY ROLLUP (region, city, month)
HAVING count(*) > 0
