WITH counted AS (
    SELECT *, 1 AS copies FROM employee_performance_raw
    UNION ALL
    SELECT review.*, if(change_action = 'INSERT', 1, -1) FROM raw_changes
    WHERE entity = 'review' AND (
        change_action = 'DELETE'
        OR review.review_comments IS NOT NULL
            AND review.evaluation_date SIMILAR TO '\d{4}-\d\d-\d\d'
            AND TRY_CAST(review.evaluation_date AS DATE) IS NOT NULL
    )
), employee_performance_raw AS (
    SELECT * EXCLUDE copies FROM counted GROUP BY ALL HAVING sum(copies) > 0
)
FROM {{backfill_reviews}}
