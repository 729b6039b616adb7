-- uses: monthly_series
SELECT sheet_id, count(*)::INT AS num_months,
    regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
    if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (
    SELECT sheet_id, num_classes AS y,
        row_number() OVER (PARTITION BY sheet_id ORDER BY month) - 1 AS x
    FROM monthly_series
)
GROUP BY sheet_id HAVING count(*) >= 3
