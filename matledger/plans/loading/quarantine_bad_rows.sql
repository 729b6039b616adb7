-- uses: judged_log
SELECT row_no, sheet_id, date, class, reasons FROM judged_log WHERE reasons <> []
UNION ALL
SELECT row_no, sheet_id, date, class, ['repeated'] FROM judged_log WHERE reasons = []
QUALIFY row_number() OVER (PARTITION BY sheet_id, day, class ORDER BY row_no) > 1
