-- The current team rows, numbered by kickoff and team.
SELECT
    team_id, kickoff,
    row_number() OVER (ORDER BY kickoff, team_id) - 1 AS row_no,
    match_date, league, team, h_a, scored, missed, pts
FROM (${clean_team_matches})
