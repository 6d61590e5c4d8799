-- Sums over all of a team's matches of a season, and over the last three.
SELECT
    team_id, season,
    count(*) AS played,
    max(kickoff) AS last_kickoff,
    coalesce(sum(pts), 0)::DOUBLE AS season_points,
    coalesce(sum(scored), 0)::DOUBLE AS scored_goals_season,
    coalesce(sum(missed), 0)::DOUBLE AS missed_goals_season,
    coalesce(sum(pts) FILTER (age <= 3), 0) / 3 AS avgn_points,
    coalesce(sum(scored) FILTER (age <= 3), 0) / 3 AS avgn_scored_goals,
    coalesce(sum(missed) FILTER (age <= 3), 0) / 3 AS avgn_missed_goals
FROM (
    SELECT *, row_number() OVER (PARTITION BY team_id, season ORDER BY kickoff DESC) AS age
    FROM (${clean_team_matches})
)
GROUP BY team_id, season
