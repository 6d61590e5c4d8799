-- Ten bins per measure, closed on the right.
WITH
known AS (SELECT * FROM (${goal_measure_values}) WHERE x IS NOT NULL),
bins AS (
    SELECT measure, low - margin AS lo, high + margin AS hi, unnest(range(1, 11))::INT AS bin
    FROM (
        SELECT
            measure, min(x) AS low, max(x) AS high,
            CASE WHEN low < high THEN 0 WHEN low = 0 THEN 0.001 ELSE abs(low) * 0.001 END AS margin
        FROM known
        GROUP BY measure
    )
)
SELECT
    measure, bin,
    lo + (bin - 1) * (hi - lo) / 10 AS lower_edge,
    lo + bin * (hi - lo) / 10 AS upper_edge,
    count(*) FILTER (least(greatest(ceil(10 * (x - lo) / (hi - lo)), 1), 10) = bin) AS n_values
FROM bins
JOIN known USING (measure)
GROUP BY ALL
