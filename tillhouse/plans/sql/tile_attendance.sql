WITH shifts AS {{backfill_attendance}}
FROM {{parts/daily_attendance}}
WHERE date_atten BETWEEN DATE '2024-11-04' AND DATE '2024-12-29'
