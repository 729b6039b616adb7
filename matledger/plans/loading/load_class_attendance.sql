-- uses: audit_columns, passing_sheets
SELECT * EXCLUDE (row_no) FROM audit_columns SEMI JOIN passing_sheets USING (sheet_id)
