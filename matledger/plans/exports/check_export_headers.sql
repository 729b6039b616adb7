-- uses: export_lines
WITH headers AS (
    SELECT e.export_id, e.sheet_id,
        list_transform(
            coalesce(cells, []), lambda h: regexp_replace(lower(h), '[^\pL\pN_]', '', 'g')
        ) AS cleaned,
        ['class', 'date', 'move1', 'move2', 'move3', 'move4', 'notes',
            'position1', 'position2', 'position3'] AS required
    FROM sheet_exports e LEFT JOIN export_lines l ON l.export_id = e.export_id AND record_no = 0
    WHERE worksheet = 'Attendance'
),
named AS (SELECT *, list_sort(list_distinct(cleaned)) AS names FROM headers)
SELECT export_id, sheet_id, cleaned,
    list_filter(required, lambda r: r NOT IN cleaned) AS missing,
    list_filter(names, lambda n: len(list_filter(cleaned, lambda c: c = n)) > 1) AS repeated,
    list_filter(names, lambda n: n NOT IN required) AS ignored,
    missing = [] AND repeated = [] AS accepted
FROM named
