-- uses: normalize_log
SELECT row_no, sheet_id, date, class_id, notes FROM normalize_log
