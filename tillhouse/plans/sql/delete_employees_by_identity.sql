WITH target AS {{backfill_employees}},
employee_data_raw AS (
    SELECT employee.* FROM raw_changes WHERE entity = 'employee' AND change_action = 'DELETE'
)
FROM target ANTI JOIN {{backfill_employees}} AS deleted USING (employee_id, dob, email, phone)
