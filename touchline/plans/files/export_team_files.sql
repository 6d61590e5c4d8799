-- The current team rows, with nulls for empty text.
SELECT * EXCLUDE (match_date, season, is_home) REPLACE (
    nullif(league, '') AS league,
    nullif(team, '') AS team,
    nullif(h_a, '') AS h_a,
    nullif(result, '') AS result
)
FROM (${clean_team_matches})
