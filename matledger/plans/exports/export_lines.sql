-- Each non-empty record of each exported log as a list of cells. The header is record 0.
WITH files AS (
    SELECT export_id, sheet_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+')
            AS records
    FROM sheet_exports WHERE worksheet = 'Attendance'
),
records AS (
    SELECT export_id, sheet_id, unnest(records) AS record, unnest(range(len(records))) AS record_no
    FROM files
)
SELECT export_id, sheet_id, record_no,
    list_transform(
        regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1),
        lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
FROM records
