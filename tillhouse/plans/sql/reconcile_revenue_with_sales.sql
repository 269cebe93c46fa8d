WITH booked AS (
    SELECT store_id, date_trunc('month', revenue_date)::DATE AS month, count(*) AS entries,
        fsum(revenue_amount) AS amount
    FROM {{backfill_revenue}} GROUP BY ALL
), sold AS (
    SELECT store_id, date_trunc('month', sale_date)::DATE AS month, count(*) AS entries,
        sum(total_sale)::BIGINT AS amount
    FROM {{backfill_sales}} GROUP BY ALL
)
SELECT ifnull(booked.store_id, sold.store_id) AS store_id,
    ifnull(booked.month, sold.month) AS month,
    ifnull(booked.entries, 0) AS revenue_entries, booked.amount AS total_revenue,
    ifnull(sold.entries, 0) AS sales_count, sold.amount AS total_sale
FROM booked FULL JOIN sold ON sold.store_id = booked.store_id AND sold.month = booked.month
