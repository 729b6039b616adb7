-- uses: moves_in_periods
SELECT aggregation_category, aggregation_value, move, count(*) AS num_times_practiced,
    rank() OVER (PARTITION BY aggregation_value ORDER BY count(*) DESC)::INT AS rank
FROM moves_in_periods
GROUP BY aggregation_category, aggregation_value, move
QUALIFY rank < 10
