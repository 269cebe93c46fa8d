SELECT store_id, city,
    regexp_replace(regexp_replace(trim(contact_info, ' '), 'x\d{1,5}$', ''), '^(001|\+1)-', '')
        AS contact_info,
    nullif(regexp_extract(contact_info, 'x(\d{1,5})$', 1), '') AS extension,
    region, store_manager, store_name
FROM (SELECT DISTINCT * FROM store_locations_raw WHERE COLUMNS(*) IS NOT NULL)
