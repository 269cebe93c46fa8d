SELECT file_path, stage_name, landed_at,
    first_value(file_path) OVER (PARTITION BY stage_name, body ORDER BY landed_at, file_path)
        AS first_path
FROM stage_files
WHERE body <> ''
QUALIFY file_path <> first_path
