-- Every unit's value in the last layer of a network of two or three layers. A table 'inputs' holds
-- the model, a key 'example', and the 'names' and 'amounts' of the inputs.
WITH
weights AS (SELECT * FROM model_weights WHERE in_unit >= 0),
biases AS (SELECT model, layer, out_unit, weight AS bias FROM model_weights WHERE in_unit = -1),
first_layer AS (
    SELECT model, example, layer, out_unit, sum(weight * x) + coalesce(any_value(bias), 0) AS z
    FROM (SELECT model, example, unnest(names) AS input_name, unnest(amounts) AS x FROM inputs)
    JOIN weights USING (model, input_name)
    LEFT JOIN biases USING (model, layer, out_unit)
    WHERE layer = 1
    GROUP BY model, example, layer, out_unit
),
second_layer AS (
    SELECT model, example, layer, out_unit, sum(weight * x) + coalesce(any_value(bias), 0) AS z
    FROM (SELECT model, example, out_unit AS in_unit, greatest(z, 0) AS x FROM first_layer)
    JOIN weights USING (model, in_unit)
    LEFT JOIN biases USING (model, layer, out_unit)
    WHERE layer = 2
    GROUP BY model, example, layer, out_unit
),
third_layer AS (
    SELECT model, example, layer, out_unit, sum(weight * x) + coalesce(any_value(bias), 0) AS z
    FROM (SELECT model, example, out_unit AS in_unit, greatest(z, 0) AS x FROM second_layer)
    JOIN weights USING (model, in_unit)
    LEFT JOIN biases USING (model, layer, out_unit)
    WHERE layer = 3
    GROUP BY model, example, layer, out_unit
)
SELECT model, example, list(z ORDER BY out_unit) AS z
FROM (SELECT * FROM second_layer UNION ALL SELECT * FROM third_layer)
SEMI JOIN (SELECT model, max(layer) AS layer FROM model_weights GROUP BY model) USING (model, layer)
GROUP BY model, example
