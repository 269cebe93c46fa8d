WITH images AS (
    FROM (
        SELECT *, 0 AS batch_no, 1 AS copies FROM employee_data_raw
        UNION ALL
        SELECT employee.*, batch_no, if(change_action = 'INSERT', 1, -1) FROM raw_changes
        WHERE entity = 'employee'
    )
    WHERE COLUMNS(* EXCLUDE salary) IS NOT NULL
), states AS (
    SELECT DISTINCT employee_id, department, batch_no,
        sum(copies) OVER (PARTITION BY employee_id, department ORDER BY batch_no) > 0 AS belongs
    FROM images
)
SELECT employee_id, department, batch_no AS from_batch,
    min(batch_no) FILTER (NOT belongs) OVER (
        PARTITION BY employee_id, department ORDER BY batch_no DESC
    ) AS to_batch
FROM states
QUALIFY belongs
    AND NOT lag(belongs, 1, false) OVER (PARTITION BY employee_id, department ORDER BY batch_no)
