-- The teams and date of every roster match.
SELECT
    match_id, team_id, match_date,
    count(*) AS n_rows,
    count(*) OVER (PARTITION BY match_id) AS n_teams
FROM (${dated_appearances})
WHERE team_id IS NOT NULL
GROUP BY match_id, team_id, match_date
