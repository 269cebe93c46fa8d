SELECT file_path, stage_name, strlen(body) AS size_bytes, md5(body) AS md5,
    landed_at AS last_modified
FROM stage_files
