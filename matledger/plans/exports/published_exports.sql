-- uses: check_export_faults
SELECT export_id, sheet_id
FROM sheet_exports ANTI JOIN check_export_faults USING (export_id)
WHERE worksheet = 'Attendance'
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY exported_at DESC, export_id DESC) = 1
