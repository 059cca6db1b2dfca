SELECT file_name, line_no,
       (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INTEGER AS record_no,
       * EXCLUDE (file_name, line_no)
FROM {{log_scan_fields | typed_actions}}
QUALIFY record_no <= 10
