WITH sheets AS (
    SELECT sheet_id, make_timestamp(max(epoch_us(updated_at))) AS loaded_at,
        max(date) AS last_class_date
    FROM class_attendance GROUP BY sheet_id
)
SELECT sheet_id, strftime(loaded_at, '%Y-%m-%d %H:%M:%S UTC') AS last_updated, last_class_date,
    (max(loaded_at::DATE) OVER () - loaded_at::DATE)::INT AS days_behind
FROM sheets
