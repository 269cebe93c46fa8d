SELECT * REPLACE (TRY_CAST(round(salary) AS BIGINT) AS salary) FROM employee_data_raw
