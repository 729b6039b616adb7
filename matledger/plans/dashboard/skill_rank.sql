-- uses: skills_sorted
SELECT * EXCLUDE (sort_order), rank() OVER (
    PARTITION BY sheet_id, skill_type, dashboard_view ORDER BY num_times_practiced DESC
)::INT AS rank, sort_order
FROM skills_sorted QUALIFY rank < 999
