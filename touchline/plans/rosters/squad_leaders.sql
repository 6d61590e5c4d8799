-- The largest sums of any one player over a team's earlier matches of the season.
WITH
played AS (
    SELECT * FROM (${dated_appearances}) WHERE team_id IS NOT NULL AND match_date IS NOT NULL
),
totals AS (
    SELECT
        side.match_id, side.team_id, side.match_date, side.season,
        sum(coalesce(earlier.goals, 0)) AS goals,
        sum(coalesce(earlier.assists, 0)) AS assists
    FROM (SELECT DISTINCT match_id, team_id, match_date, season FROM played) AS side
    LEFT JOIN (SELECT * FROM played WHERE player_id IS NOT NULL) AS earlier
        ON earlier.team_id = side.team_id
        AND earlier.season = side.season
        AND (earlier.match_date, earlier.match_id) < (side.match_date, side.match_id)
    GROUP BY side.match_id, side.team_id, side.match_date, side.season, earlier.player_id
)
SELECT
    match_id, team_id, match_date, season,
    max(goals)::BIGINT AS top_goals,
    max(assists)::BIGINT AS top_assists
FROM totals
GROUP BY ALL
