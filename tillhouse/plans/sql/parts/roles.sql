FROM (
    VALUES ('HR_ROLE', true, false), ('SALES_MARKETING_ROLE', false, true),
        ('IT_ROLE', false, false), ('COMPANY_ADMIN', true, true), ('ACCOUNTADMIN', true, true),
        (NULL, false, false)
) AS roles (reader_role, sees_contacts, sees_budgets)
