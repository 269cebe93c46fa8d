SELECT employee_id,
    if(evaluation_date SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(evaluation_date AS DATE), NULL)
        AS evaluation_date,
    if(performance_score = -100, 100, performance_score) AS performance_score,
    ifnull(review_comments, 'No Comments') AS review_comments
FROM (
    SELECT DISTINCT * FROM employee_performance_raw
    WHERE COLUMNS(* EXCLUDE review_comments) IS NOT NULL
)
