-- uses: worksheet_scan
-- The exported records in the shape of the log, each file standing as a sheet of its own.
SELECT row_number() OVER (ORDER BY export_id, record_no) AS row_no, export_id AS sheet_id,
    * EXCLUDE (export_id, record_no, sheet_id)
FROM worksheet_scan
