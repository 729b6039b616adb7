-- uses: attendance_in_views, skill_rank, most_practiced_headline
WITH tiles AS (
    SELECT sheet_id, dashboard_view, count(DISTINCT month) AS months, count(*) AS classes,
        sum(duration) / 60 AS hours
    FROM attendance_in_views GROUP BY ALL
),
elements (sheet_id, dashboard_view, section, label, value, text, sort_order) AS (
    SELECT sheet_id, dashboard_view, 'tiles', 'time_spent_training', NULL, months || ' months', NULL
    FROM tiles
    UNION ALL
    SELECT sheet_id, dashboard_view, 'tiles', 'classes_attended', classes, NULL, NULL FROM tiles
    UNION ALL
    SELECT sheet_id, dashboard_view, 'tiles', 'class_hours', hours, NULL, NULL FROM tiles
    UNION ALL
    SELECT sheet_id, dashboard_view, 'months', month, count(*), NULL, NULL
    FROM attendance_in_views GROUP BY sheet_id, dashboard_view, month
    UNION ALL
    SELECT sheet_id, dashboard_view, if(skill_type = 'move', 'all_moves', 'positions'), skill,
        num_times_practiced, NULL, sort_order
    FROM skill_rank
    UNION ALL
    SELECT sheet_id, dashboard_view, 'top_moves', skill, num_times_practiced, NULL, sort_order
    FROM skill_rank WHERE skill_type = 'move' AND rank < 10
    UNION ALL
    SELECT sheet_id, dashboard_view, 'headlines', skill_type, NULL, headline, NULL
    FROM most_practiced_headline
)
FROM elements SEMI JOIN tiles USING (sheet_id, dashboard_view)
