SELECT sheet_id, date, count(*) AS classes, coalesce(sum(duration), 0)::BIGINT AS minutes
FROM class_attendance LEFT JOIN class_catalog c ON c.id = class_id
GROUP BY ALL
