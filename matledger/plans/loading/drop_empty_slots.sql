-- uses: unpivot_slots
SELECT * FROM unpivot_slots WHERE move <> ''
