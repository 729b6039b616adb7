-- uses: normalize_log
SELECT DISTINCT 'class' AS catalog, sheet_id, date, class_id, class_id AS item_id
FROM normalize_log WHERE date IS NOT NULL AND class_id IS NOT NULL
