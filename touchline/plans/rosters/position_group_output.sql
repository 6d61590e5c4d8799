-- Output per team, season and position group.
SELECT
    team_id, season, macro_position,
    count(*) AS appearances,
    sum(coalesce(minutes, 0))::BIGINT AS minutes,
    sum(coalesce(goals, 0))::BIGINT AS goals,
    sum(coalesce(assists, 0))::BIGINT AS assists,
    sum(coalesce(xg, 0)) AS xg,
    sum(coalesce(xa, 0)) AS xa
FROM (${dated_appearances})
JOIN (${map_positions}) USING (roster_id)
WHERE team_id IS NOT NULL AND season IS NOT NULL
GROUP BY team_id, season, macro_position
