WITH attendance AS {{backfill_attendance}},
scored AS {{backfill_reviews}},
claims AS {{backfill_expenses}}
SELECT id AS employee_id,
    (SELECT count(*) FROM attendance WHERE attendance.employee_id = id) AS shifts,
    (SELECT count(*) FROM attendance WHERE attendance.employee_id = id AND status = 'Absent')
        AS absences,
    (SELECT count(*) FROM scored WHERE scored.employee_id = id) AS reviews,
    (SELECT avg(performance_score) FROM scored WHERE scored.employee_id = id) AS mean_score,
    (
        SELECT performance_score FROM scored
        WHERE scored.employee_id = id AND evaluation_date IS NOT NULL
        ORDER BY evaluation_date DESC, performance_score DESC LIMIT 1
    ) AS latest_score,
    (SELECT ifnull(sum(amount), 0)::BIGINT FROM claims WHERE claims.employee_id = id)
        AS expense_total
FROM (SELECT DISTINCT employee_id AS id FROM {{backfill_employees}})
