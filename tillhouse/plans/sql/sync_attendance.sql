-- The backfill of the raw table as it stands after all changes.
WITH counted AS (
    SELECT *, 1 AS copies FROM employee_attendance_raw
    UNION ALL
    SELECT attendance.*, if(change_action = 'INSERT', 1, -1) FROM raw_changes
    WHERE entity = 'attendance'
), employee_attendance_raw AS (
    SELECT * EXCLUDE copies FROM counted GROUP BY ALL HAVING sum(copies) > 0
)
FROM {{backfill_attendance}}
