SELECT * FROM class_attendance
