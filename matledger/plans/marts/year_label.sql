SELECT sheet_id, date, class_id, year(date)::VARCHAR AS year FROM class_attendance
