WITH children (table_name, kind, id) AS (
    SELECT 'store_sales_raw', 'store', store_id FROM store_sales_raw
    UNION ALL SELECT 'revenue_raw', 'store', store_id FROM revenue_raw
    UNION ALL SELECT 'marketing_campaign_raw', 'store', store_id FROM marketing_campaign_raw
    UNION ALL SELECT 'finance_expenses_raw', 'employee', employee_id FROM finance_expenses_raw
    UNION ALL SELECT 'employee_attendance_raw', 'employee', employee_id FROM employee_attendance_raw
    UNION ALL SELECT 'employee_performance_raw', 'employee', employee_id
        FROM employee_performance_raw
    UNION ALL SELECT 'it_live_raw', 'device', device_id FROM it_live_raw
), known (kind, id) AS (
    SELECT 'store', store_id FROM {{backfill_stores}}
    UNION SELECT 'employee', employee_id FROM {{backfill_employees}}
    UNION SELECT 'device', device_id FROM it_infrastructure_raw
), listed (kind, id, in_raw) AS (
    SELECT 'store', store_id, true FROM store_locations_raw
    UNION SELECT 'employee', employee_id, true FROM employee_data_raw
)
SELECT table_name, id AS missing_id, count(*) AS row_count,
    ifnull(in_raw, false) AS lost_in_cleaning
FROM children ANTI JOIN known USING (kind, id) LEFT JOIN listed USING (kind, id)
WHERE id IS NOT NULL
GROUP BY ALL
