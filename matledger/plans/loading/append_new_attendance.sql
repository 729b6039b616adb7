-- uses: audit_columns
SELECT * FROM class_attendance
UNION ALL
SELECT * EXCLUDE (row_no)
FROM audit_columns ANTI JOIN class_attendance USING (sheet_id, date, class_id)
WHERE date IS NOT NULL AND class_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sheet_id, date, class_id ORDER BY row_no) = 1
