SELECT * REPLACE (
    if(
        regexp_full_match(trim(revenue_amount, ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'),
        least(TRY_CAST(revenue_amount AS DOUBLE), 10000),
        0
    ) AS revenue_amount
)
FROM revenue_raw
