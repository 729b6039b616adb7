-- The log with the day that each date cell stands for, if any.
SELECT *,
    CASE
        WHEN date LIKE '%0000%' THEN NULL
        WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') THEN try_strptime(date, '%Y-%m-%d')
        WHEN regexp_full_match(date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(date, '%m/%d/%Y')
    END::DATE AS day
FROM attendance_log
