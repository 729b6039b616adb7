-- uses: exports_as_log AS attendance_log, check_sheet_faults, check_export_headers
SELECT sheet_id AS export_id, reason, value, occurrences FROM check_sheet_faults
UNION ALL SELECT export_id, 'missing_header', unnest(missing), 1 FROM check_export_headers
UNION ALL SELECT export_id, 'repeated_header', unnest(repeated), 1 FROM check_export_headers
