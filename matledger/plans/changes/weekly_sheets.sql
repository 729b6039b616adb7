-- Each run with the sheets that it handles. Every such load has a number of its own.
WITH sundays AS (
    SELECT timezone('America/New_York', unnest(generate_series(
        TIMESTAMP '2025-01-12 12:00',
        greatest(TIMESTAMP '2025-01-12', make_timestamp(epoch_us(max(received_at))))
            + INTERVAL 8 DAY,
        INTERVAL 7 DAY
    ))) AS run_at
    FROM log_edits
),
handled AS (
    SELECT (SELECT min(run_at) FROM sundays) AS run_at, sheet_id FROM attendance_log
    UNION
    SELECT run_at, sheet_id FROM log_edits ASOF JOIN sundays ON received_at <= run_at
)
SELECT *, row_number() OVER (ORDER BY run_at, sheet_id) AS load_no FROM handled
