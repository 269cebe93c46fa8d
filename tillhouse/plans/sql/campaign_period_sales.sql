SELECT *, if(budget > 0, total_sale / budget, NULL) AS sales_per_budget
FROM (
    SELECT campaign.*, count(sales_id) AS sales_count,
        ifnull(sum(sales.total_sale), 0)::BIGINT AS total_sale
    FROM {{backfill_campaigns}} AS campaign
    LEFT JOIN {{backfill_sales}} AS sales
        ON sales.store_id = campaign.store_id AND sale_date BETWEEN start_date AND end_date
    GROUP BY ALL
)
