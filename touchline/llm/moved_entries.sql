-- The table 'codebooks' with every entry moved to the mean of its nearest parts, rounded down.
SELECT part, entry, place, coalesce(mean, x) AS x
FROM codebooks
LEFT JOIN (
    SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
    FROM cells
    JOIN (${nearest_entries}) USING (vec_id, part)
    GROUP BY part, entry, place
) USING (part, entry, place)
