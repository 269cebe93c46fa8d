WITH RECURSIVE employees AS {{backfill_employees}},
contacts AS (
    SELECT employee_id,
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS contact
    FROM employees WHERE contains(email, '@')
    UNION
    SELECT employee_id, regexp_replace(phone, '\D', '', 'g') AS digits
    FROM employees WHERE length(digits) >= 7
), reached (employee_id, other_id) AS (
    SELECT employee_id, employee_id FROM employees
    UNION
    SELECT reached.employee_id, theirs.employee_id
    FROM reached
    JOIN contacts AS ours ON ours.employee_id = reached.other_id
    JOIN contacts AS theirs ON theirs.contact = ours.contact
)
SELECT employee_id, min(other_id) AS person_id, count(*) AS linked_ids FROM reached GROUP BY ALL
