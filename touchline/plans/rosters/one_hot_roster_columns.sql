-- The indicators of side and position that are 1.
WITH levels AS (
    SELECT
        coalesce(list(DISTINCT h_a ORDER BY h_a) FILTER (h_a IS NOT NULL), []) AS sides,
        coalesce(list(DISTINCT position ORDER BY position) FILTER (position IS NOT NULL), [])
            AS positions
    FROM rosters
)
SELECT DISTINCT
    roster_id,
    (list_position(sides, h_a) - 1)::INT AS h_a_index,
    (len(sides) + list_position(positions, position) - 1)::INT AS position_index,
    (len(sides) + len(positions))::INT AS width
FROM (
    SELECT *, (SELECT sides FROM levels) AS sides, (SELECT positions FROM levels) AS positions
    FROM rosters
)
