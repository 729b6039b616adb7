-- uses: skill_counts
SELECT *, row_number() OVER (
    PARTITION BY sheet_id, skill_type, dashboard_view ORDER BY num_times_practiced DESC, skill
)::INT AS sort_order
FROM skill_counts
