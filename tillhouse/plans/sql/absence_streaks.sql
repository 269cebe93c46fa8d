WITH absent AS (
    SELECT DISTINCT employee_id, date_atten AS day FROM {{backfill_attendance}}
    WHERE status = 'Absent'
), starts AS (FROM absent EXCEPT SELECT employee_id, day + 1 FROM absent),
ends AS (FROM absent EXCEPT SELECT employee_id, day - 1 FROM absent)
SELECT starts.employee_id, starts.day AS first_day, ends.day AS last_day,
    (ends.day - starts.day + 1)::INT AS days
FROM starts ASOF JOIN ends ON starts.employee_id = ends.employee_id AND starts.day <= ends.day
WHERE ends.day - starts.day >= 2
