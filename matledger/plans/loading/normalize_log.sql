-- uses: parsed_log
SELECT row_no, sheet_id, day AS date, nullif(class, '') AS class, c.id AS class_id,
    nullif(COLUMNS('^(notes|position\d|move\d)$'), '')
FROM parsed_log LEFT JOIN class_catalog c ON c.name = nullif(class, '')
