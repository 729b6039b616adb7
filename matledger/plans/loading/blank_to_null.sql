SELECT row_no, sheet_id, nullif(COLUMNS('^(date|class|notes|position\d|move\d)$'), '')
FROM attendance_log
