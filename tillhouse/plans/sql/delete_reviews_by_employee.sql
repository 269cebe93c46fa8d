FROM {{backfill_reviews}} AS kept
WHERE NOT EXISTS (
    FROM raw_changes
    WHERE entity = 'review' AND change_action = 'DELETE' AND review.employee_id = kept.employee_id
)
