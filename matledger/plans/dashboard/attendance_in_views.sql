-- Every attendance twice: in the overall view and in its year's.
SELECT a.*, duration, location, strftime(date, '%Y-%m') AS month,
    unnest(['Overall', year(date)::VARCHAR]) AS dashboard_view
FROM class_attendance a LEFT JOIN class_catalog c ON c.id = class_id
