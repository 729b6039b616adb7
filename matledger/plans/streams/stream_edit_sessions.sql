WITH pauses AS (
    SELECT *, epoch_us(edited_at)
        - lag(epoch_us(edited_at)) OVER (PARTITION BY sheet_id ORDER BY edited_at) AS micros
    FROM (SELECT DISTINCT * FROM log_edits)
),
sessions AS (
    SELECT *, count(*) FILTER (micros > 30 * 60e6) OVER (PARTITION BY sheet_id ORDER BY edited_at)
        AS session
    FROM pauses
)
SELECT sheet_id, min(edited_at) AS started_at, max(edited_at) AS ended_at, count(*) AS num_edits,
    count(*) FILTER (op = 'delete') AS num_deletes
FROM sessions GROUP BY sheet_id, session
