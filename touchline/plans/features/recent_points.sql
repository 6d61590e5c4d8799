-- Points in a team's five previous matches.
SELECT
    team_id, kickoff,
    (count(*) OVER recent)::INT AS n_matches,
    coalesce(sum(pts) OVER recent, 0)::BIGINT AS n_points
FROM (${clean_team_matches})
WINDOW recent AS (PARTITION BY team_id ORDER BY kickoff ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
