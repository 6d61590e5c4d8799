-- The ids above the largest stored one, up to the largest announced one.
SELECT
    match_id, mark,
    (match_id - mark - 1) // 999 AS chunk_no,
    'https://stats.example/match/' || match_id AS url
FROM (
    SELECT mark, unnest(generate_series(mark + 1, (SELECT max(match_id) FROM fixtures))) AS match_id
    FROM (SELECT coalesce(max(match_id), 0) AS mark FROM rosters)
)
