-- uses: moves_joined
SELECT sheet_id, move, unnest(['month', 'year', 'overall']) AS aggregation_category,
    unnest([strftime(date, '%Y-%m'), year, 'overall']) AS aggregation_value
FROM moves_joined WHERE move IS NOT NULL
