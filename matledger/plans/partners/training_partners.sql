-- uses: shared_sessions
SELECT sheet_id,
    row_number() OVER (
        PARTITION BY sheet_id ORDER BY num_shared DESC, last_shared DESC, partner_id
    )::INT AS rank,
    partner_id, num_shared AS shared_sessions, last_shared
FROM shared_sessions QUALIFY rank <= 5
