-- The size of every layer.
SELECT
    *,
    layer = 1 OR coalesce(n_inputs <= max(n_units) OVER feeding, FALSE) AS fits
FROM (
    SELECT
        model, layer,
        max(in_unit) + 1 AS n_inputs,
        max(out_unit) + 1 AS n_units,
        count(*) FILTER (in_unit != -1) AS n_weights,
        count(*) FILTER (in_unit = -1) AS n_biases
    FROM (SELECT DISTINCT * FROM model_weights)
    GROUP BY model, layer
)
WINDOW feeding AS (PARTITION BY model ORDER BY layer RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)
