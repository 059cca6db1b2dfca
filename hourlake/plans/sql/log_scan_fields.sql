SELECT source.file_name, source.line_no, * EXCLUDE (source)
FROM {{scanned_lines | without_markers}}
WHERE source.outcome = 'record'
