SELECT sheet_id, date, year(date)::VARCHAR AS year, strftime(date, '%Y-%m') AS month, class_id,
    c.name AS class, c.type AS class_type, c.duration AS class_duration
FROM class_attendance LEFT JOIN class_catalog c ON c.id = class_id
