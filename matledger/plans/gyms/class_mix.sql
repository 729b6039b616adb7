SELECT
    concat_ws(
        ',',
        if(grouping(location) = 0, 'location', NULL),
        if(grouping(class_type) = 0, 'class_type', NULL),
        if(grouping(year) = 0, 'year', NULL)
    ) AS grouped_by,
    location, class_type, year, count(*) AS num_classes, sum(duration)::BIGINT AS minutes,
    count(DISTINCT sheet_id) AS num_sheets
FROM (
    SELECT sheet_id, location, type AS class_type, year(date)::VARCHAR AS year, duration
    FROM class_attendance LEFT JOIN class_catalog c ON c.id = class_id
)
GROUP BY CUBE (location, class_type, year) HAVING count(*) > 0
