WITH shifts AS {{sync_attendance}}
FROM {{parts/daily_attendance}}
