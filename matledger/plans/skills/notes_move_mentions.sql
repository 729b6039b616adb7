-- uses: moves_joined
SELECT sheet_id, date, class_id, name AS move,
    EXISTS (
        FROM moves_joined m
        WHERE m.sheet_id = a.sheet_id AND m.date = a.date AND m.class_id = a.class_id
            AND m.move = name
    ) AS logged
FROM class_attendance a
JOIN (SELECT DISTINCT name FROM move_catalog WHERE name <> '')
    ON CASE WHEN contains(lower(notes), lower(name)) THEN regexp_matches(
        lower(notes), '(^|[^\pL\pN])' || regexp_escape(lower(name)) || '($|[^\pL\pN])'
    ) END
