SELECT row_no, class, c.id AS class_id
FROM attendance_log LEFT JOIN class_catalog c ON c.name = class
