SELECT *,
    (coalesce(returned_on, max(last_class_date) OVER ()) - last_class_date)::INT AS days_away
FROM (
    SELECT sheet_id, date AS last_class_date,
        lead(date) OVER (PARTITION BY sheet_id ORDER BY date) AS returned_on
    FROM (SELECT DISTINCT sheet_id, date FROM class_attendance)
)
QUALIFY days_away > 21
