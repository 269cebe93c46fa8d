SELECT expense_id, employee_id, category AS expense_type, least(amount, 5000) AS amount,
    dates AS expense_date, comments AS expense_description
FROM finance_expenses_raw
WHERE COLUMNS(['expense_id', 'amount', 'dates', 'comments']) IS NOT NULL
