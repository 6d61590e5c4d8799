-- Missing values, mean and range per league and measure.
SELECT
    league, measure,
    count(*) AS n_rows,
    count(*) FILTER (x IS NULL) AS n_missing,
    avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM (${goal_measure_values})
GROUP BY ALL
