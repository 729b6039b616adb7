SELECT DISTINCT sheet_id, strftime(date, '%Y-%m') AS aggregation_value,
    strftime(date, '%Y') AS year, strftime(date, '%m') AS month
FROM class_attendance
