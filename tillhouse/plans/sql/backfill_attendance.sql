SELECT DISTINCT * FROM employee_attendance_raw WHERE COLUMNS(*) IS NOT NULL
