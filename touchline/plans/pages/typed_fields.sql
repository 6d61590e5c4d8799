-- The rows of a table 'texts' with its map 'field' read as finite numbers ('number') and as whole
-- numbers ('whole').
SELECT
    *,
    map(map_keys(field), [if(isfinite(n), n, NULL) FOR n IN numbers]) AS number,
    map(map_keys(field), [if(n = floor(n), try_cast(n AS BIGINT), NULL) FOR n IN numbers]) AS whole
FROM (SELECT *, [try_cast(cell AS DOUBLE) FOR cell IN map_values(field)] AS numbers FROM texts)
