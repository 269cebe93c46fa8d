SELECT *, count(*) OVER (PARTITION BY expense_id) AS candidates
FROM (
    SELECT expense_id, employee_id, category AS expense_type, least(amount, 5000) AS amount,
        dates AS expense_date, comments AS expense_description
    FROM finance_expenses_raw AS claim
    WHERE claim.expense_id IS NOT NULL AND claim.amount IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY expense_id
    ORDER BY expense_date DESC NULLS LAST, amount DESC, employee_id NULLS LAST,
        expense_type NULLS LAST, expense_description NULLS LAST
) = 1
