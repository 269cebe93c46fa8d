SELECT department, count(*) AS employees FROM {{backfill_employees}} GROUP BY ALL
