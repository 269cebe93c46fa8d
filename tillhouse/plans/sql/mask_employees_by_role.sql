SELECT reader_role, employee.* REPLACE (
    if(sees_contacts, email, 'XXX@' || split_part(email, '@', 2)) AS email,
    if(sees_contacts, phone, 'XXX-XXX-' || right(phone, 4)) AS phone
)
FROM {{backfill_employees}} AS employee, {{parts/roles}}
