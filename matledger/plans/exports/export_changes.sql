-- uses: worksheet_scan, check_export_headers
WITH files AS (
    SELECT export_id, sheet_id,
        lag(export_id) OVER (PARTITION BY sheet_id ORDER BY exported_at, export_id)
            AS previous_export_id
    FROM sheet_exports JOIN check_export_headers USING (export_id, sheet_id)
    WHERE accepted
),
records AS (
    SELECT export_id AS file, count(*) AS copies,
        to_json([date, class, notes, position1, position2, position3, move1, move2, move3, move4])
            AS record
    FROM worksheet_scan GROUP BY ALL
),
kept AS (
    SELECT export_id, sum(least(new.copies, old.copies)) AS size
    FROM files
    JOIN records new ON new.file = export_id
    JOIN records old ON old.file = previous_export_id AND old.record = new.record
    GROUP BY ALL
),
sizes AS (SELECT file, sum(copies) AS size FROM records GROUP BY ALL)
SELECT files.*,
    coalesce(kept.size, 0)::BIGINT AS num_kept,
    coalesce(new.size, 0)::BIGINT - num_kept AS num_added,
    coalesce(old.size, 0)::BIGINT - num_kept AS num_removed
FROM files
LEFT JOIN kept USING (export_id)
LEFT JOIN sizes new ON new.file = export_id
LEFT JOIN sizes old ON old.file = previous_export_id
