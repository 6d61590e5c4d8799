-- For every part in a table 'cells', its nearest entry in a table 'codebooks'.
SELECT vec_id, part, entry, sum((cells.x - codebooks.x) * (cells.x - codebooks.x)) AS distance
FROM cells
JOIN codebooks USING (part, place)
GROUP BY vec_id, part, entry
QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
