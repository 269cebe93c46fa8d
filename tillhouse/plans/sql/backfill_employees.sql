SELECT employee_id, first_name, last_name, dob, email,
    regexp_replace(regexp_replace(trim(phone, ' '), 'x\d{1,5}$', ''), '^(001|\+1)-', '') AS phone,
    nullif(regexp_extract(phone, 'x(\d{1,5})$', 1), '') AS phone_extension,
    hire_date, department
FROM (SELECT DISTINCT * FROM employee_data_raw WHERE COLUMNS(* EXCLUDE salary) IS NOT NULL)
