-- A key ends up with its first insert at or after its last clearing. If it was never cleared, its
-- backfilled rows come before any insert.
WITH seed AS {{backfill_expenses}},
changes AS (
    SELECT expense.expense_id, expense.employee_id, expense.category AS expense_type,
        least(expense.amount, 5000) AS amount, expense.dates AS expense_date,
        expense.comments AS expense_description, batch_no, change_action, is_update
    FROM raw_changes
    WHERE entity = 'expense' AND expense.expense_id IS NOT NULL AND expense.amount IS NOT NULL
),
cleared AS (
    SELECT expense_id, max(batch_no) AS cleared_in FROM changes
    WHERE change_action = 'DELETE' OR is_update
    GROUP BY ALL
), kept AS (FROM seed ANTI JOIN cleared USING (expense_id))
FROM kept
UNION ALL
SELECT expense_id, employee_id, expense_type, amount, expense_date, expense_description
FROM changes ANTI JOIN kept USING (expense_id) LEFT JOIN cleared USING (expense_id)
WHERE change_action = 'INSERT' AND batch_no >= ifnull(cleared_in, batch_no)
QUALIFY row_number() OVER (
    PARTITION BY expense_id
    ORDER BY batch_no, expense_date DESC NULLS LAST, amount DESC, employee_id NULLS LAST,
        expense_type NULLS LAST, expense_description NULLS LAST
) = 1
