-- The rows of a table 'matches' as their team files give them back, with the file's path.
SELECT league || '/' || team_id || '-' || team || '.csv' AS file_path, *
FROM (
    SELECT * REPLACE (
        regexp_replace(league, '/|^\.{0,2}\z', '_', 'g') AS league,
        regexp_replace(coalesce(team, ''), '/|^\z', '_', 'g') AS team,
        nullif(h_a, '') AS h_a,
        nullif(result, '') AS result
    )
    FROM matches
)
