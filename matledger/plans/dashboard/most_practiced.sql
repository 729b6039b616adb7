-- uses: skill_counts
SELECT * FROM skill_counts
QUALIFY num_times_practiced
    = max(num_times_practiced) OVER (PARTITION BY sheet_id, skill_type, dashboard_view)
