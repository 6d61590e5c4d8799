-- The current matches in one file per league and team, which has the team's latest name.
WITH matches AS (
    SELECT * EXCLUDE (match_date, season, is_home)
        REPLACE (arg_max(team, kickoff) OVER (PARTITION BY league, team_id) AS team)
    FROM (${clean_team_matches})
)
SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY kickoff) - 1 AS line_index
FROM (${filed_matches})
