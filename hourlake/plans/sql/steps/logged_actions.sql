-- The typed action of every log record.
SELECT * EXCLUDE (file_name, line_no) FROM {{log_scan_fields | typed_actions}}
