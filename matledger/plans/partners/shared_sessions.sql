WITH visits AS (
    SELECT sheet_id, date, class_id
    FROM class_attendance JOIN class_catalog c ON c.id = class_id AND location <> 'Online'
)
SELECT a.sheet_id, b.sheet_id AS partner_id, count(*) AS num_shared, max(date) AS last_shared
FROM visits a JOIN visits b USING (date, class_id)
WHERE a.sheet_id <> b.sheet_id GROUP BY ALL
