-- uses: extended_entries, parsed_log, log_cells, stored_facts
WITH cells AS (FROM log_cells LEFT JOIN extended_entries USING (catalog, name)),
passing AS (
    SELECT sheet_id
    FROM parsed_log ANTI JOIN (FROM cells WHERE id IS NULL) USING (sheet_id)
    GROUP BY sheet_id
    HAVING count(day) = count(*) AND count(DISTINCT (day, class)) = count(*)
),
facts AS (
    SELECT catalog, item_id AS id, sheet_id FROM stored_facts ANTI JOIN passing USING (sheet_id)
    UNION ALL
    SELECT catalog, id, sheet_id
    FROM cells
    JOIN (SELECT row_no FROM cells WHERE catalog = 'class') USING (row_no)
    SEMI JOIN passing USING (sheet_id)
    WHERE catalog <> 'class'
    UNION ALL
    SELECT catalog, id, sheet_id
    FROM cells SEMI JOIN passing USING (sheet_id)
    WHERE catalog = 'class'
)
SELECT catalog, id, name, type, duration, location, coalesce(added, false) AS added,
    count(sheet_id) AS num_fact_rows
FROM extended_entries LEFT JOIN facts USING (catalog, id)
GROUP BY ALL
