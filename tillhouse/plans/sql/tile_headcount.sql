SELECT count(*) AS employees FROM {{backfill_employees}}
