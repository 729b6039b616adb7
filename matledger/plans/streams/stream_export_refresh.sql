-- uses: check_export_faults, published_exports, ingest_sheet_exports
SELECT e.sheet_id, count(*) AS num_files, count(failed) AS num_failed, p.export_id,
    (SELECT count(*) FROM ingest_sheet_exports a WHERE a.sheet_id = e.sheet_id) AS attendance_rows
FROM sheet_exports e
LEFT JOIN (SELECT DISTINCT export_id AS failed FROM check_export_faults) ON failed = e.export_id
LEFT JOIN published_exports p ON p.sheet_id = e.sheet_id
WHERE worksheet = 'Attendance'
GROUP BY e.sheet_id, p.export_id
