SELECT sheet_id, date, class_id, strftime(date, '%Y-%m') AS month FROM class_attendance
