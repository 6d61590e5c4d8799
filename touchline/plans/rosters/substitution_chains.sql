-- Links followed one at a time, until they end or a row comes up again.
WITH RECURSIVE
links AS (
    SELECT DISTINCT own.roster_id, own.match_id, substitute.roster_id AS target
    FROM rosters AS own
    LEFT JOIN rosters AS substitute
        ON substitute.roster_id = own.roster_in AND substitute.match_id = own.match_id
),
walks AS (
    SELECT roster_id, [roster_id] AS visited, target FROM links
    UNION ALL
    SELECT walks.roster_id, list_append(visited, links.roster_id), links.target
    FROM walks
    JOIN links ON links.roster_id = walks.target
    WHERE NOT list_contains(visited, links.roster_id)
)
SELECT
    roster_id, match_id,
    visited[-1] AS final_roster_id,
    (len(visited) - 1)::INT AS hops,
    visited IS NULL AS is_loop
FROM links
LEFT JOIN (SELECT roster_id, visited FROM walks WHERE target IS NULL) USING (roster_id)
