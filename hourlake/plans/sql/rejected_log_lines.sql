SELECT file_name, line_no, if(well_quoted, 'too_many_fields', 'broken_quoting') AS reason, line
FROM {{scanned_lines}}
WHERE outcome = 'rejected'
