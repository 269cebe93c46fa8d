WITH departments AS (
    SELECT employee_id, min(department) AS department FROM {{backfill_employees}} GROUP BY ALL
), claims AS (
    FROM finance_expenses_raw
    WHERE COLUMNS(['expense_id', 'amount', 'dates', 'comments']) IS NOT NULL
)
SELECT department, date_trunc('month', dates)::DATE AS month, category AS expense_type,
    count(*) AS claims, count(DISTINCT employee_id) AS claimants,
    sum(least(amount, 5000))::BIGINT AS total_amount,
    sum(greatest(amount - 5000, 0))::BIGINT AS amount_over_cap
FROM claims LEFT JOIN departments USING (employee_id)
GROUP BY ALL
