-- The processed table, numbered by kickoff and team, with nulls for empty text.
SELECT
    row_number() OVER (ORDER BY kickoff, team_id) - 1 AS row_no,
    * REPLACE (
        nullif(league, '') AS league,
        nullif(team, '') AS team,
        nullif(h_a, '') AS h_a,
        nullif(result, '') AS result
    )
FROM (${build_match_features})
