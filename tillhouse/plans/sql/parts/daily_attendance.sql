SELECT date_atten, count(*) AS total,
    count(*) FILTER (status = 'Present') AS present,
    count(*) FILTER (status = 'Absent') AS absent,
    count(*) FILTER (status = 'On Leave') AS on_leave
FROM shifts
GROUP BY ALL
