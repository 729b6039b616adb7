-- uses: attendance_rows
SELECT *, TIMESTAMPTZ '2025-01-12 17:00:00+00' AS created_at, created_at AS updated_at
FROM attendance_rows
