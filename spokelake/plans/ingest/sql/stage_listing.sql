SELECT stage, path, octet_length(content) AS size, md5(content) AS md5, modified_at AS last_modified
FROM current_files
