-- Every class cell, and every slot that is filled.
SELECT row_no, sheet_id, catalog, slot, nullif(name, '') AS name
FROM (
    SELECT row_no, sheet_id,
        unnest(['class', 'position', 'position', 'position', 'move', 'move', 'move', 'move'])
            AS catalog,
        unnest([0, 1, 2, 3, 1, 2, 3, 4]) AS slot,
        unnest([class, position1, position2, position3, move1, move2, move3, move4]) AS name
    FROM attendance_log
)
WHERE catalog = 'class' OR name <> ''
